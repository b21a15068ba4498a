"""sensorlake: device telemetry on Spark.

Readings arrive on a message bus; the feed keeps the latest value of every
metric of every device, archives history as partitioned Parquet, and a report
service answers each request with a snapshot of one environment.  Everything is
built from DataFrame and Structured Streaming operators shared between batch
and streaming jobs.
"""

__version__ = "0.1.0"

"""Sources and sinks: topics (Kafka or landed Parquet), Parquet tables, working folders."""

from .storage import cut_lineage, fresh_dir, work_root
from .tables import (
    current_version,
    read_archive_table,
    read_current,
    read_partitioned,
    read_readings,
    read_state_snapshot,
    write_version,
)
from .topics import read_kafka, read_topic, stream_kafka, stream_topic

__all__ = [
    "current_version",
    "cut_lineage",
    "fresh_dir",
    "read_archive_table",
    "read_current",
    "read_kafka",
    "read_partitioned",
    "read_readings",
    "read_state_snapshot",
    "read_topic",
    "stream_kafka",
    "stream_topic",
    "work_root",
    "write_version",
]

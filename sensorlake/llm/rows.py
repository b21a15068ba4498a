"""Helpers shared by the corpus operators: Arrow row mapping, folds, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import sensorlake.llm

# Functions travel to the executors with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sensorlake.llm)

SLICE_ROWS = 256


def map_rows(df: DataFrame, inputs: list[str], added: str, make: Callable[[], Callable[..., tuple]],
             keep: list[str] | None = None, by_slice: bool = False) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL schema), computed row by row from ``inputs``.

    ``make()`` runs once per task and returns a function from the input values to
    the tuple of added values.  Rows are handled in small slices, so a task holds
    few texts at a time.  ``keep`` names the columns that stay (default: all);
    they pass through unconverted.  Columns named like an added one are replaced.
    With ``by_slice`` the function takes the lists of input values of a slice and
    returns the list of its tuples.
    """
    new = T.StructType.fromDDL(added)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    fields = T.StructType([df.schema[c] for c in keep] + new.fields)
    df = df.select(*dict.fromkeys([*keep, *inputs]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, function = to_arrow_schema(fields), make()
        types = [field.type for field in target]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                values = [part.column(c).to_pylist() for c in inputs]
                rows = function(*values) if by_slice else [function(*row) for row in zip(*values)]
                columns = [part.column(c).cast(kind) for c, kind in zip(keep, types)]
                columns += [pa.array(values, type=kind) for values, kind in zip(zip(*rows), types[len(keep):])]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.mapInArrow(run, fields)


def held_out(doc_id: Column) -> Column:
    """True for the fourth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """``docs`` joined to at most ``limit`` rows of ``labels``, chosen by a hash of the id.

    The bound makes the labels small enough to broadcast, so no text is
    shuffled.  Labels without an id are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull()).select("doc_id", *columns)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    keep = [c for c in docs.columns if c not in columns]
    return docs.select(*keep).join(F.broadcast(chosen), "doc_id")

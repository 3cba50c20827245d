"""Helpers for passes over texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierwell.session import run_folder

SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` in each hold about ``max_bytes``.

    A single longer text makes a slice of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns whose names equal one of ``names``, ignoring case."""
    taken = {n.lower() for n in names}
    return df.select(*(f"`{c}`" for c in df.columns if c.lower() not in taken))


def extended(df: DataFrame, fields: list[T.StructField]) -> T.StructType:
    """The schema of ``df`` followed by ``fields``."""
    return T.StructType([*df.schema.fields, *fields])


def append(batch: pa.RecordBatch, schema: T.StructType, columns: list[pa.Array]) -> pa.RecordBatch:
    """``batch`` followed by ``columns``, named by ``schema``."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later jobs then start from the files, also after an executor is lost.
    """
    path = f"{run_folder(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

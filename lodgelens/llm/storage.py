"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.session import run_path

#: Most bytes of keys and numbers that are sent to every executor.
_BROADCAST_BYTES = 8 << 20
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python while a job on whole texts runs.

    Spark's usual batch of 10,000 long texts takes hundreds of megabytes outside the heap.
    """
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that read the table,
    never the work that made it. The folder's owner clears old runs.
    """
    path = run_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a written table of numbers for broadcast if it has at most 8 MB.

    Texts then stay where they are in a join that picks some of them. Spark's own estimate would
    count the files of hashes at several times their size. A larger table is left to Spark.
    The count reads only the table's footers, and the rows are the same either way.
    """
    return F.broadcast(df) if df.count() * 8 * len(df.columns) <= _BROADCAST_BYTES else df

"""Summary tables that micro-batches keep current: plain Parquet files, only ever appended to.

Each batch appends the current rows of the keys that it changed, with the number of the batch,
and readers take the newest row of each key. A batch that is repeated after a restart appends
equal rows, which changes nothing. Nothing is counted by adding up batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append what a micro-batch changed."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(table)


def newest_rows(spark: SparkSession, table: str, keys: list[str], with_batch: bool = False) -> DataFrame:
    """The newest row of each key."""
    rows = spark.read.parquet(table)
    values = F.struct(*[name for name in rows.columns if name not in keys])
    newest = rows.groupBy(*keys).agg(F.max_by(values, BATCH).alias("newest")).select(*keys, "newest.*")
    return newest if with_batch else newest.drop(BATCH)


def compact(spark: SparkSession, table: str, target: str, keys: list[str]) -> None:
    """Copy the newest rows to a new table, from which a stopped stream can go on."""
    newest_rows(spark, table, keys, with_batch=True).write.parquet(target)

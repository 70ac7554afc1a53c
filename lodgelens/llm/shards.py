"""Shards of near-equal size that keep equal texts together.

Longest-processing-time scheduling: groups sorted by size go, one after the other, to
the shard with the least load, which a heap finds. Only groups large enough to matter
are placed one by one; there can't be more of them than ``shards * 256``. All smaller
groups are first poured into as many bins by hash, and the bins are placed like groups.
So the schedule's length is fixed, whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.storage import written

_BINS_PER_SHARD = 256
#: Parts of a shard that number their rows independently.
_PARTS = 1024
#: Bytes that a record needs besides its text.
_RECORD_BYTES = 16


def longest_first(units: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Give each ``(key, size)`` a shard: largest first, to the least-loaded shard. Ties go by key."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(units, key=lambda unit: (-unit[1], unit[0])):
        load, placed[key] = heap[0]
        heapq.heapreplace(heap, (load + size, placed[key]))
    return placed


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Assign every row of ``docs(doc_id, text)`` to one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the
    text's UTF-8 bytes plus 16. Equal texts share a shard, even when their group alone
    exceeds a shard's fair part; it then has the shard nearly to itself. Null counts as the
    empty text. ``slot`` numbers a shard's rows from 0 without gaps. Sizes decide, so a
    different number of shards gives a new plan: ``law`` is ``bytes``, ``grown_shard`` null.
    """
    spark = docs.sparkSession
    bins = shards * _BINS_PER_SHARD
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + _RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("content"),
    )
    rows = written(rows.withColumn("bin", F.pmod(F.xxhash64("content"), F.lit(bins)).cast("int")), "digests")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = written(rows.groupBy("content", "bin").agg(F.sum("size").alias("size")), "groups")
    large = groups.where(F.col("size") * bins >= total)
    small = groups.where(F.col("size") * bins < total).groupBy("bin").agg(F.sum("size").alias("size"))
    # At most ``bins`` groups reach a bin's fair part, and there are ``bins`` bins.
    units = [((1, row.content), row.size_) for row in large.select("content", F.col("size").alias("size_")).collect()]
    units += [((0, f"{row.bin:09d}"), row.size_) for row in small.select("bin", F.col("size").alias("size_")).collect()]
    placed = longest_first(units, shards)
    own = spark.createDataFrame([(key, shard) for (kind, key), shard in placed.items() if kind], "content string, own int")
    shared = spark.createDataFrame([(int(key), shard) for (kind, key), shard in placed.items() if not kind], "bin int, shared int")

    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int")
    sharded = (
        rows.join(F.broadcast(own), "content", "left")
        .join(F.broadcast(shared), "bin", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), part.alias("part"))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("shard", "part").count()
    starts = starts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    # One start for each part of a shard, so this side is bounded too.
    return (
        sharded.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("start") + F.col("place") - 1).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards."""
    return balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))

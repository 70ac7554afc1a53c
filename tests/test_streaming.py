"""Streaming jobs resume exactly after a stop and end equal to their batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import curate as C
from lodgelens.operators import trends as T
from lodgelens.operators.hotels import hotel_statistics
from lodgelens.operators.places import city_summary
from lodgelens.plans.curation import merge_curated_delivery, read_curated_target
from lodgelens.plans.tables import raw_reviews
from lodgelens.session import run_path
from lodgelens.streaming.tables import append_batch, newest_rows
from tests.compare import differences


@pytest.fixture(scope="module")
def raw(spark, root):
    return raw_reviews(spark, os.path.join(root, "odd"))


def deliver(raw, landing, parts, which):
    bucket = F.pmod(F.col("review_id"), F.lit(parts))
    for i in which:
        raw.where(bucket == i).coalesce(1).write.mode("append").parquet(landing)


def run_twice(raw, base, start):
    landing = f"{base}/landing"
    deliver(raw, landing, 4, [0, 1])
    start(landing).awaitTermination()
    deliver(raw, landing, 4, [2, 3])
    start(landing).awaitTermination()
    # A further restart with nothing new must not change the result.
    start(landing).awaitTermination()


def test_merge_is_idempotent_and_order_free(spark, raw):
    target = run_path(spark, "t-merge")
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(3))
    for i in [2, 0, 2, 1, 0]:
        merge_curated_delivery(spark, raw.where(bucket == i), target)
    merged = read_curated_target(spark, target)
    assert merged.count() == merged.select("review_id").distinct().count()
    expected = C.curate(raw).dropDuplicates(["review_id"])
    assert not differences(merged.collect(), expected.collect())


def test_a_repeated_batch_changes_nothing(spark):
    path = run_path(spark, "t-batches")
    first = spark.createDataFrame([("a", 1), (None, 5)], "k string, n int")
    second = spark.createDataFrame([("a", 3), ("b", 2)], "k string, n int")
    for batch_id, rows in enumerate([first, second]):
        append_batch(rows, path, batch_id)
    append_batch(second.where("k = 'a'"), path, 1)  # as much as an interrupted attempt had written
    found = {row.k: row.n for row in newest_rows(spark, path, ["k"]).collect()}
    assert found == {"a": 3, "b": 2, None: 5}

"""Physical plan checks: pushdown, pruning, no Python in the hot path, bounded broadcasts."""

from __future__ import annotations

import os

import pytest

from lodgelens.plans import catalog, hotels, places, reports, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        places.city_summary,
        hotels.hotel_statistics,
        hotels.latest_review_per_hotel,
        words.word_frequency_by_city,
        words.most_used_words_by_city,
        reports.city_report,
        reports.hotel_profiles,
    ],
)
def test_no_python_and_no_cartesian_product(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert forbidden not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    df = catalog.distinct_cities(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "Positive_Review" not in read and "Tags" not in read


def test_hotel_filter_reaches_the_scan(spark, folder):
    df = hotels.compare_hotels(spark, folder, ["A hotel", "Another"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "In(Hotel_Name" in plan


def test_top_words_per_city_limit_each_partition_before_shuffling(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(words.most_used_words_by_city(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [hotels.hotel_statistics, hotels.hotel_locations])
def test_positions_reduce_rows_with_a_hash_aggregate_first(spark, folder, job):
    lines = plan_of(job(spark, folder)).splitlines()
    hash_keys = [l for l in lines if "HashAggregate(keys=[Hotel_Name" in l and "lat" in l.split("functions")[0]]
    assert hash_keys, "rows should first be reduced per (hotel, lat, lng) by a hash aggregate"
    sort_aggs = [l for l in lines if "SortAggregate" in l]
    assert all("keys=[Hotel_Name#" in l or "key=[Hotel_Name#" in l for l in sort_aggs)


def test_raw_reviews_are_spread_only_on_request(spark, folder):
    from lodgelens.plans.tables import SCAN_PARTITIONS, raw_reviews

    assert "Exchange" not in plan_of(raw_reviews(spark, folder))
    spark.conf.set(SCAN_PARTITIONS, "3")
    try:
        assert raw_reviews(spark, folder).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(SCAN_PARTITIONS)

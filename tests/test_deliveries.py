"""Deliveries merged in any shape and order, CSV folders of mixed layout, and strict number text."""

from __future__ import annotations

import pytest

from lodgelens.functions import parsing as P
from lodgelens.operators.curate import curate
from lodgelens.plans.curation import merge_curated_delivery, read_curated_target
from lodgelens.plans.sentiment import model_key
from lodgelens.schema import RAW_REVIEW_COLUMNS
from lodgelens.session import run_path
from lodgelens.sources.reviews import read_raw_reviews_csv, write_raw_reviews_csv
from tests.helpers import raw_reviews


def _lines(spark, *ids):
    return raw_reviews(spark, [{"review_id": i} for i in ids])


def _merged(spark, target):
    return sorted(row.review_id for row in read_curated_target(spark, target).collect())


def test_a_delivery_sent_again_with_more_rows_adds_these(spark):
    target = run_path(spark, "t-merge")
    merge_curated_delivery(spark, _lines(spark, 1), target)
    merge_curated_delivery(spark, _lines(spark, 1, 2), target)
    merge_curated_delivery(spark, _lines(spark, 1, 2), target)
    assert _merged(spark, target) == [1, 2]


def test_an_interrupted_merge_is_completed_by_repeating_it(spark):
    target = run_path(spark, "t-merge-broken")
    merge_curated_delivery(spark, _lines(spark, 1), target)
    delivery = _lines(spark, 2, 3, 3, 4)
    curate(delivery).where("review_id = 3").limit(1).write.mode("append").parquet(target)  # as far as it came
    merge_curated_delivery(spark, delivery, target)
    assert _merged(spark, target) == [1, 2, 3, 4]


def test_each_csv_file_binds_columns_by_its_own_header(spark):
    path = run_path(spark, "t-csv-orders")
    first = raw_reviews(spark, [{"review_id": 1, "Hotel_Name": "First"}])
    second = raw_reviews(spark, [{"review_id": 2, "Hotel_Name": "Second"}])
    write_raw_reviews_csv(first, f"{path}/a")
    second.select(list(reversed(RAW_REVIEW_COLUMNS))).write.option("header", True).option("escape", '"').csv(f"{path}/b")
    rows = read_raw_reviews_csv(spark, f"{path}/*").orderBy("review_id").collect()
    assert [(r.review_id, r.Hotel_Name) for r in rows] == [(1, "First"), (2, "Second")]


def test_a_csv_file_without_a_required_column_is_an_error(spark):
    path = run_path(spark, "t-csv-missing")
    raw_reviews(spark, [{}]).drop("Tags").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="Tags"):
        read_raw_reviews_csv(spark, path)


def test_replaced_reviews_get_another_model(spark):
    folder = run_path(spark, "t-model-key")
    _lines(spark, 1, 2).write.parquet(f"{folder}/hotel_reviews.parquet")
    before = model_key(spark, folder)
    assert model_key(spark, folder) == before
    _lines(spark, 3, 4).write.mode("overwrite").parquet(f"{folder}/hotel_reviews.parquet")
    assert model_key(spark, folder) != before


def test_only_decimal_number_text_is_a_number(spark):
    texts = ["9.5", " -1.5 ", "1e2", "1d", "2.5f", "NaN", "Infinity", "", "NA", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(P.lenient_double("t")).collect()
    assert [r[0] for r in rows] == [9.5, -1.5, 100.0] + [None] * 7


def test_a_tag_may_end_in_a_line_break(spark):
    row = spark.createDataFrame([("[' a \n']",)], "t string").select(P.parse_tags("t")).first()
    assert row[0] == ["a \n"]


def test_countries_of_several_words_can_be_named(spark):
    df = spark.createDataFrame([("1 Some Street Wellington New Zealand",)], "a string")
    assert df.select(P.extract_country("a"), P.extract_country("a", ["New Zealand"])).first()[:] == ("Zealand", "New Zealand")

"""CSV exports: declared schema, binding by header name, raw values kept."""

from __future__ import annotations

import os


from lodgelens.schema import RAW_REVIEW_COLUMNS
from lodgelens.session import run_path
from lodgelens.sources.reviews import read_raw_reviews_csv, write_raw_reviews_csv
from tests.compare import differences
from tests.helpers import raw_reviews


def test_csv_round_trip_keeps_padding_quotes_commas_and_column_order(spark):
    raw = raw_reviews(
        spark,
        [
            {"Reviewer_Nationality": " ", "Positive_Review": ' "quoted", with comma '},
            {"Reviewer_Nationality": "", "Tags": "[' Room, Garden View ', ' Guest's Favourite Room ']"},
            {"Reviewer_Nationality": None, "Negative_Review": None},
        ],
    )
    path = run_path(spark, "csv-test")
    reordered = raw.select(list(reversed(RAW_REVIEW_COLUMNS)))
    write_raw_reviews_csv(reordered, path)
    back = read_raw_reviews_csv(spark, path)
    assert back.columns == RAW_REVIEW_COLUMNS
    assert not differences(back.collect(), raw.collect())


def test_whole_table_round_trip(spark, root):
    from lodgelens.plans.tables import raw_reviews as table

    raw = table(spark, os.path.join(root, "odd"))
    path = run_path(spark, "csv-odd")
    write_raw_reviews_csv(raw, path)
    back = read_raw_reviews_csv(spark, path, multi_line=True)
    assert not differences(back.collect(), raw.collect())

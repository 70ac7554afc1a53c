"""The four reports over a small table whose results are worked out by hand.

All reviews are made up for the tests.
"""

from __future__ import annotations

import pytest

from lodgelens.plans import reports
from lodgelens.session import run_path
from tests.helpers import raw_reviews

MILAN = {"Hotel_Name": "Hotel B", "Hotel_Address": "5 Via Roma 20100 Milan Italy", "lat": "45.46", "lng": "9.19"}
NO_POSITION = {"Hotel_Name": "Hotel C", "Positive_Review": "quiet quiet quiet", "lat": "NA"}

STATISTICS_OF_A = ("Hotel A", 2, 2, 1, 9.0, 6.0, 7.5, 48.85, 2.35, 15.0)
# "Nothing" hides a missing text from the city summary only; per hotel it counts as one.
STATISTICS_OF_B = ("Hotel B", 1, 1, 1, 4.0, 4.0, 4.0, 45.46, 9.19, 10.0)


@pytest.fixture(scope="module")
def folder(spark):
    path = run_path(spark, "report-reviews")
    rows = [
        {"days_since_review": "4 days"},
        {
            "days_since_review": "1 day",
            "Reviewer_Nationality": " France ",
            "Reviewer_Score": "6.0",
            "Additional_Number_of_Scoring": "20",
            "Negative_Review": "Small room",
            "Positive_Review": "Great view",
            "Tags": "[' Couple ']",
        },
        MILAN
        | {
            "days_since_review": "2 days",
            "Average_Score": "7.0",
            "Reviewer_Score": "4.0",
            "Negative_Review": "Cold soup",
            "Positive_Review": "Nothing",
            "Tags": "[' Solo traveler ']",
        },
        # The busiest hotel of the raw table, but none of its rows is kept.
        NO_POSITION,
        NO_POSITION,
        NO_POSITION,
    ]
    raw_reviews(spark, rows).write.parquet(f"{path}/hotel_reviews.parquet")
    return path


def test_overview_counts_kept_rows_only(spark, folder):
    rows = [tuple(row) for row in reports.overview_report(spark, folder).collect()]
    assert rows == [(3, 2, 2, 2, "great", "cold", "Couple")]


def test_city_report_lists_tied_words(spark, folder):
    rows = [tuple(row) for row in reports.city_report(spark, folder).collect()]
    assert rows == [
        ("Milan", 1, 1, 7.0, 1, 0, 1, ["cold", "nothing", "soup"], 1, "cold", 1),
        ("Paris", 2, 1, 8.0, 1, 2, 2, ["great", "room"], 2, "negative", 1),
    ]


def test_profiles_show_cities_and_latest_review(spark, folder):
    rows = sorted(tuple(row) for row in reports.hotel_profiles(spark, folder).collect())
    assert rows == [
        (*STATISTICS_OF_A, ["Paris"], 1, "Great view", "Small room"),
        (*STATISTICS_OF_B, ["Milan"], 2, "Nothing", "Cold soup"),
    ]


def test_comparison_takes_named_or_busiest_hotels(spark, folder):
    of_a = (*STATISTICS_OF_A, 1, "Great view", "Small room")
    of_b = (*STATISTICS_OF_B, 2, "Nothing", "Cold soup")
    assert sorted(tuple(row) for row in reports.hotel_comparison(spark, folder).collect()) == [of_a, of_b]
    assert [tuple(row) for row in reports.hotel_comparison(spark, folder, ["Hotel B", "Hotel C"]).collect()] == [of_b]

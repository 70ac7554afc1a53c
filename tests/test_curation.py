"""Curation rules on small hand-made rows, including dirty values."""

from __future__ import annotations

import datetime
import re

import pytest

from lodgelens.operators import curate as C
from lodgelens.operators import sentiment as S
from lodgelens.operators.places import city_summary
from lodgelens.operators.words import review_words
from tests.helpers import raw_reviews


def one_column(df, column):
    return [r[column] for r in df.orderBy("review_id").collect()]


def test_review_date_is_parsed_leniently(spark):
    raw = raw_reviews(
        spark,
        [{"Review_Date": d} for d in ["8/3/2017", "13/45/2017", "2/30/2017", "08/03/2017", "", None]],
    )
    assert one_column(C.parse_review_date(raw), "Review_Date") == [
        datetime.date(2017, 8, 3), None, None, datetime.date(2017, 8, 3), None, None
    ]


def test_days_since_review_takes_first_digit_run(spark):
    raw = raw_reviews(spark, [{"days_since_review": v} for v in ["0 days", "31 day", "unknown", "", None]])
    assert one_column(C.parse_days_since_review(raw), "days_since_review") == [0, 31, None, None, None]


def test_scores_and_coordinates_cast_to_double_without_failing(spark):
    raw = raw_reviews(
        spark,
        [
            {"Average_Score": "8.7", "lat": "NA", "lng": ""},
            {"Average_Score": "", "lat": "51.5", "lng": "abc"},
        ],
    )
    nums = C.cast_numeric_columns(raw).orderBy("review_id").collect()
    assert nums[0]["Average_Score"] == 8.7 and nums[1]["Average_Score"] is None
    coords = C.cast_coordinates(raw).orderBy("review_id").collect()
    assert [(r["lat"], r["lng"]) for r in coords] == [(None, None), (51.5, None)]


def test_counts_cast_to_int_leniently(spark):
    raw = raw_reviews(spark, [{"Total_Number_of_Reviews": v} for v in ["12", " 7 ", "NA", "", "1.5", None]])
    assert one_column(C.cast_numeric_columns(raw), "Total_Number_of_Reviews") == [
        12, 7, None, None, None, None
    ]


def test_tags_are_split_trimmed_and_empty_pieces_dropped(spark):
    raw = raw_reviews(
        spark,
        [
            {"Tags": "[' A b ', ' C, d ']"},
            {"Tags": "[]"},
            {"Tags": None},
            {"Tags": "[' Guest's Favourite Room ', ' Room, Garden View ']"},
        ],
    )
    assert one_column(C.parse_tags(raw), "Tags") == [
        ["A b", "C", "d"],
        [],
        None,
        ["Guests Favourite Room", "Room", "Garden View"],
    ]


@pytest.mark.parametrize(
    "address, country, city",
    [
        ("1 King Street London W1 2AB United Kingdom", "United Kingdom", "London"),
        ("1 Mill Road London Canary Wharf E14 6BD United Kingdom", "United Kingdom", "London"),
        ("5 Avenue de France 75013 Paris France", "France", "Paris"),
        ("France", "France", None),
        ("12 somewhere 99", None, None),
        ("1 Street Rome Italy ", None, None),
        ("1 Street London United  Kingdom", "United Kingdom", "Street"),
        (None, None, None),
    ],
)
def test_country_and_city_from_address(spark, address, country, city):
    raw = raw_reviews(spark, [{"Hotel_Address": address}])
    assert C.extract_country(raw).first()["Country_Hotel"] == country
    assert C.extract_city(raw).first()["City_Hotel"] == city


def test_damaged_rows_are_dropped_with_a_reason(spark):
    raw = raw_reviews(
        spark,
        [
            {"review_id": 1},
            {"review_id": 2, "lng": "NA"},
            {"review_id": 3, "Reviewer_Nationality": " "},
            {"review_id": 4, "Reviewer_Nationality": ""},
            {"review_id": 5, "Reviewer_Nationality": "  "},
            {"review_id": 6, "Reviewer_Nationality": None},
            {"review_id": 7, "Reviewer_Nationality": "germany"},
            {"review_id": 8, "lat": None, "Reviewer_Nationality": None},
        ],
    )
    kept = C.curate(raw)
    assert one_column(kept, "review_id") == [1, 7]
    assert one_column(kept, "Reviewer_Nationality") == ["Germany", "germany"]
    damaged = {r["review_id"]: r["reason"] for r in C.damaged_reviews(raw).collect()}
    assert damaged == {2: "coordinates", 3: "nationality", 4: "nationality", 5: "nationality",
                       6: "nationality", 8: "coordinates"}


def test_seasons_follow_months_and_null_month_has_no_season(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12, None]
    raw = raw_reviews(
        spark, [{"Review_Date": f"{m}/1/2016" if m else None} for m in months]
    )
    assert one_column(C.review_season(C.curate(raw)), "Season") == [
        "Winter", "Spring", "Spring", "Summer", "Summer", "Autumn", "Autumn", "Winter", None
    ]


def test_placeholder_rules_differ_between_city_counts_and_training(spark):
    raw = raw_reviews(
        spark,
        [
            {"Negative_Review": "Nothing", "Positive_Review": "No Positive"},
            {"Negative_Review": "nothing", "Positive_Review": None},
        ],
    )
    summary = city_summary(C.curate(raw)).first()
    assert (summary["TotalN"], summary["TotalP"]) == (1, 0)
    labelled = sorted((r["Review"], r["Sentiment"]) for r in S.sentiment_dataset(C.curate(raw)).collect())
    assert labelled == [("Nothing", 0), ("nothing", 0)]


def test_review_words_join_halves_and_skip_null_half(spark):
    raw = raw_reviews(
        spark,
        [
            {"review_id": 1, "Negative_Review": " Bad  bed ", "Positive_Review": None},
            {"review_id": 2, "Negative_Review": None, "Positive_Review": None},
            {"review_id": 3, "Negative_Review": "Très\tSALE!", "Positive_Review": "café 😀"},
        ],
    )
    words = [(r["review_id"], r["word"]) for r in review_words(C.curate(raw)).collect()]
    assert sorted(words) == [(1, "bad"), (1, "bed"), (3, "café"), (3, "sale!"), (3, "très"), (3, "😀")]


def test_the_jvm_compiles_the_curation_of_all_columns(spark, capsys):
    C.curate(raw_reviews(spark, [{}])).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # larger methods are interpreted for good

"""Ties, NULL keys and extremes in the per-group picks."""

from __future__ import annotations

from lodgelens.operators import curate as C
from lodgelens.operators import hotels as H
from lodgelens.operators import words as W
from lodgelens.operators.catalog import hotels_by_city
from tests.helpers import raw_reviews


def test_most_used_keeps_all_ties_and_least_used_keeps_one(spark):
    freq = spark.createDataFrame(
        [("Rome", "a", 2), ("Rome", "b", 2), ("Rome", "c", 1), ("Rome", "d", 1), (None, "z", 9)],
        "City_Hotel string, word string, Frequency long",
    )
    top = sorted((r["Words"], r["Frequency"]) for r in W.most_used_words_by_city(freq).collect())
    assert top == [("a", 2), ("b", 2)]
    least = W.least_used_word_by_city(freq).collect()
    assert [(r["City_Hotel"], r["Words"], r["Frequency"]) for r in least] == [("Rome", "c", 1)]


def test_word_extremes_break_ties_by_smallest_word(spark):
    freq = spark.createDataFrame(
        [("b", 5), ("a", 5), ("z", 1), ("y", 1)], "word string, Frequency long"
    )
    row = W.most_least_used_word(freq).first()
    assert (row["most_word"], row["most_frequency"], row["least_word"], row["least_frequency"]) == (
        "a", 5, "y", 1
    )


def test_per_year_pick_includes_null_year(spark):
    freq = spark.createDataFrame(
        [(2016, "x", 3), (2016, "w", 3), (None, "q", 1)], "Review_Year int, word string, Frequency long"
    )
    rows = {r["Review_Year"]: (r["Words"], r["Frequency"]) for r in W.most_used_word_by_year(freq).collect()}
    assert rows == {2016: ("w", 3), None: ("q", 1)}


def test_latest_review_ties_take_both_texts_from_one_row(spark):
    raw = raw_reviews(
        spark,
        [
            {"days_since_review": "3 days", "Positive_Review": "a", "Negative_Review": "z"},
            {"days_since_review": "3 days", "Positive_Review": "b", "Negative_Review": "a"},
            {"days_since_review": "9 days", "Positive_Review": "0", "Negative_Review": "0"},
            {"days_since_review": "unknown", "Positive_Review": "!", "Negative_Review": "!"},
            {"Hotel_Name": "Hotel B", "days_since_review": None},
        ],
    )
    rows = H.latest_review_per_hotel(C.curate(raw).repartition(3)).collect()
    assert [(r["Hotel_Name"], r["days_since_review"], r["Positive_Review"], r["Negative_Review"]) for r in rows] == [
        ("Hotel A", 3, "a", "z")
    ]


def test_longest_reviews_keep_every_tie(spark):
    raw = raw_reviews(
        spark,
        [
            {"review_id": 1, "Review_Total_Positive_Word_Counts": "7"},
            {"review_id": 2, "Review_Total_Positive_Word_Counts": "7"},
            {"review_id": 2, "Review_Total_Positive_Word_Counts": "7"},
            {"review_id": 3, "Review_Total_Positive_Word_Counts": "2"},
            {"review_id": 4, "Review_Total_Positive_Word_Counts": None},
        ],
    )
    ids = sorted(r["review_id"] for r in H.longest_positive_reviews(C.curate(raw)).collect())
    assert ids == [1, 2, 2]


def test_average_score_ranks_highest_first(spark):
    raw = raw_reviews(
        spark,
        [
            {"Hotel_Name": "Low", "Average_Score": "7.0"},
            {"Hotel_Name": "High", "Average_Score": "9.0"},
            {"Hotel_Name": "None", "Average_Score": ""},
        ],
    )
    rows = H.hotel_average_score(C.curate(raw)).collect()
    assert [(r["Hotel_Name"], r["Average_Score"]) for r in rows] == [
        ("High", 9.0), ("Low", 7.0), ("None", None)
    ]


def test_lookups_use_like_and_unknown_hotels_give_no_row(spark):
    raw = raw_reviews(
        spark,
        [
            {"Hotel_Name": "Paris Inn", "Hotel_Address": "1 Rue 75001 Paris France"},
            {"Hotel_Name": "Roma Inn", "Hotel_Address": "1 Via 00100 Rome Italy"},
        ],
    )
    curated = C.curate(raw)
    assert [r["Hotel_Name"] for r in hotels_by_city(curated, "Par%").collect()] == ["Paris Inn"]
    assert H.compare_hotels(curated, ["Nowhere"]).count() == 0
    assert H.compare_hotels(curated, ["Paris Inn", "Paris Inn"]).count() == 1


def test_mean_of_repeated_score_is_exact(spark):
    raw = raw_reviews(spark, [{"Average_Score": "9.6"} for _ in range(37)])
    from lodgelens.operators.places import city_summary

    assert city_summary(C.curate(raw).repartition(5)).first()["Average_Score"] == 9.6


def test_stop_words_are_left_out_in_any_case(spark):
    curated = C.curate(raw_reviews(spark, [{"Positive_Review": "The room and the view", "Negative_Review": "AND noise"}]))
    counts = {r["word"]: r["Frequency"] for r in W.word_frequency(curated, stop_words=("The", "and")).collect()}
    assert counts == {"room": 1, "view": 1, "noise": 1}
    assert {r["word"] for r in W.word_frequency(curated).collect()} >= {"room", "view", "noise", "the"}


def test_word_weights_are_shares_of_the_top_count(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("top", 8), ("rare", 1)], "word string, Frequency long")
    found = [tuple(r) for r in W.top_word_weights(counts, 3).orderBy("rank").collect()]
    assert found == [(1, "top", 8, 1.0), (2, "a", 2, 0.25), (3, "b", 2, 0.25)]

"""Hotel tables, alternatives, trends and the published set on small worked-out tables, all made up."""

from __future__ import annotations

from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from lodgelens.operators import quality, trends
from lodgelens.operators.curate import curate
from lodgelens.plans import hotel_dimension
from lodgelens.session import run_path
from tests.helpers import raw_reviews


def test_each_review_refers_to_one_hotel(spark):
    rows = [
        {"Hotel_Name": "Same", "Hotel_Address": "5 Long Lane Prague Czech Republic", "Average_Score": None},
        {"Hotel_Name": "Same", "Hotel_Address": None, "Average_Score": "8.1"},
        {"Hotel_Name": "Same", "lat": "-0.0", "lng": "0"},
        {"Hotel_Name": "Same", "lat": "0", "lng": "-0.0", "Hotel_Address": "Somewhere 1 Queenstown New Zealand"},
        {"Hotel_Name": None, "Hotel_Address": None},
    ]
    reviews = curate(raw_reviews(spark, rows))
    hotels, referring = hotel_dimension.split_hotels(reviews, run_path(spark, "t-hotels"))
    found = {(row.Hotel_Name, row.lat): row for row in hotels.collect()}
    assert len(found) == 3 and sum(row.Total_Reviews for row in found.values()) == referring.count() == 5
    prague = found["Same", 48.85]
    assert (prague.Country_Hotel, prague.City_Hotel, prague.Average_Score, prague.Total_Reviews) == ("Czech Republic", "Prague", 8.1, 2)
    assert found["Same", 0.0].Total_Reviews == 2 and found[None, 48.85].City_Hotel is None
    assert "Hotel_Address" not in referring.columns
    assert referring.join(hotels, "hotel_id").count() == 5


def _km(a, b):
    half = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * asin(min(1.0, sqrt(half)))


def test_months_without_reviews_do_not_count_in_the_trend(spark):
    dates = {"11/5/2015": "4", "1/9/2016": "6", "1/10/2016": "8", "5/1/2016": "3", "1/2/2017": "10"}
    rows = [{"Review_Date": date, "Reviewer_Score": score} for date, score in dates.items()]
    found = trends.hotel_score_trend(curate(raw_reviews(spark, [*rows, {"Reviewer_Score": "NA"}, {"Review_Date": None}])))
    found = found.orderBy("Review_Year", "Review_Month").collect()
    assert [tuple(row)[1:] for row in found] == [
        (2015, 11, 1, 4.0, 4.0, None),
        (2016, 1, 2, 7.0, 6.0, None),
        (2016, 5, 1, 3.0, 3.0, None),
        (2017, 1, 1, 10.0, 10.0, 6.0),
    ]


def test_quality_report_counts_each_row_once(spark):
    rows = [{"lat": "NA"}, {"lat": "NA"}, {"lat": " "}, {"lat": None}, {"lat": "b"}, {}]
    found = {row.column_name: tuple(row)[1:] for row in quality.export_quality_report(raw_reviews(spark, rows)).collect()}
    assert len(found) == 11 and found["lat"] == (6, 2, 3, "NA") and found["lng"] == (6, 0, 0, None)
    empty = quality.export_quality_report(raw_reviews(spark, rows).limit(0)).collect()
    assert len(empty) == 11 and {tuple(row)[1:] for row in empty} == {(0, 0, 0, None)}

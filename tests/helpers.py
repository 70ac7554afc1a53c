"""Builders for small raw review tables used by unit tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from lodgelens.schema import RAW_REVIEW_COLUMNS, RAW_REVIEW_SCHEMA

_ids = itertools.count(1)

DEFAULT_RAW = {
    "Hotel_Address": "1 Main Street 1000 Paris France",
    "Additional_Number_of_Scoring": "10",
    "Review_Date": "8/3/2017",
    "Average_Score": "8.0",
    "Hotel_Name": "Hotel A",
    "Reviewer_Nationality": " Germany ",
    "Negative_Review": "No Negative",
    "Review_Total_Negative_Word_Counts": "0",
    "Total_Number_of_Reviews": "100",
    "Positive_Review": "Great room",
    "Review_Total_Positive_Word_Counts": "2",
    "Total_Number_of_Reviews_Reviewer_Has_Given": "1",
    "Reviewer_Score": "9.0",
    "Tags": "[' Leisure trip ', ' Couple ']",
    "days_since_review": "0 days",
    "lat": "48.85",
    "lng": "2.35",
}


def raw_reviews(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw review rows: unspecified columns take the defaults above."""
    data = []
    for r in rows:
        full = {**DEFAULT_RAW, **r}
        full.setdefault("review_id", next(_ids))
        data.append(tuple(full[c] for c in RAW_REVIEW_COLUMNS))
    return spark.createDataFrame(data, RAW_REVIEW_SCHEMA)

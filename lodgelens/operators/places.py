"""Per-city summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import is_real_text
from lodgelens.operators.aggregates import count_where, mean_of
from lodgelens.schema import (
    AVERAGE_SCORE,
    CITY,
    HOTEL_NAME,
    NATIONALITY,
    NEGATIVE,
    POSITIVE,
    SUMMARY_NEGATIVE_PLACEHOLDERS,
    SUMMARY_POSITIVE_PLACEHOLDERS,
)


def city_summary(
    curated: DataFrame,
    *,
    score_column: str = AVERAGE_SCORE,
    negative_placeholders: Sequence[str] = SUMMARY_NEGATIVE_PLACEHOLDERS,
    positive_placeholders: Sequence[str] = SUMMARY_POSITIVE_PLACEHOLDERS,
    with_nationalities: bool = False,
) -> DataFrame:
    """Reviews, hotels, mean score (weighted by review) and real texts per city.

    The distinct hotel count is planned by Catalyst as a (city, hotel) partial
    aggregate followed by a per-city count, so a city holding a third of all rows
    still aggregates map-side before the shuffle. ``with_nationalities`` adds
    the distinct nationality count to the same aggregate (one scan and one
    shuffle for both distinct counts).
    """
    aggs = [
        F.count(F.lit(1)).alias("Total_Reviews"),
        F.count_distinct(HOTEL_NAME).alias("Number_Hotel"),
        mean_of(score_column, exact=True).alias("Average_Score"),
        count_where(is_real_text(NEGATIVE, negative_placeholders)).alias("TotalN"),
        count_where(is_real_text(POSITIVE, positive_placeholders)).alias("TotalP"),
    ]
    if with_nationalities:
        aggs.append(F.count_distinct(NATIONALITY).alias("Different_Nationality"))
    return curated.groupBy(CITY).agg(*aggs)


def nationalities_per_city(curated: DataFrame) -> DataFrame:
    """Distinct reviewer nationalities per city, by city."""
    return (
        curated.groupBy(CITY)
        .agg(F.count_distinct(NATIONALITY).alias("Different_Nationality"))
        .orderBy(CITY)
    )

"""Per-hotel statistics, positions, latest reviews and longest texts.

A hotel is identified by its name only, so two hotels sharing a name form one
group. Every per-hotel pick is an aggregate with partial aggregation, so the
busiest hotel never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import is_real_text
from lodgelens.operators.aggregates import EXACT_SUM_TYPE, count_where, mean_of, smallest
from lodgelens.schema import (
    ADDITIONAL_SCORING,
    CITY,
    AVERAGE_SCORE,
    DAYS_SINCE,
    HOTEL_NAME,
    LAT,
    LNG,
    NEGATIVE,
    NEGATIVE_WORDS,
    POSITIVE,
    POSITIVE_WORDS,
    REVIEW_ID,
    REVIEWER_SCORE,
    TEXT_NEGATIVE_PLACEHOLDERS,
    TEXT_POSITIVE_PLACEHOLDERS,
)

STATISTICS_COLUMNS = [
    HOTEL_NAME,
    "Total_Reviews",
    "Total_Positive_Reviews",
    "Total_Negative_Reviews",
    "Max_Reviewer_Score",
    "Min_Reviewer_Score",
    "Avg_Reviewer_Score",
    "Latitude",
    "Longitude",
    "Avg_Additional_Number_of_Scoring",
]


def hotel_locations(curated: DataFrame) -> DataFrame:
    """One position per hotel name: the smallest (lat, lng) pair of its rows.

    Rows are first reduced to distinct (hotel, lat, lng) with a hash aggregate;
    the struct minimum, which Spark can only evaluate with a sort-based
    aggregate, then runs over that small intermediate.
    """
    positions = curated.groupBy(HOTEL_NAME, LAT, LNG).agg(F.count(F.lit(1)).alias("_n"))
    # The row count rides along in the struct (positions are distinct, so it never
    # decides the order); referencing it keeps the reducing aggregate in the plan.
    return (
        positions.groupBy(HOTEL_NAME)
        .agg(smallest(LAT, LNG, "_n").alias("p"))
        .select(HOTEL_NAME, F.col("p.lat").alias(LAT), F.col("p.lng").alias(LNG))
    )


def hotel_average_score(curated: DataFrame) -> DataFrame:
    """Mean overall score per hotel, highest first, NULL last, ties by name."""
    return (
        curated.groupBy(HOTEL_NAME)
        .agg(mean_of(AVERAGE_SCORE, exact=True).alias(AVERAGE_SCORE))
        .orderBy(F.col(AVERAGE_SCORE).desc_nulls_last(), F.col(HOTEL_NAME).asc())
    )


def hotel_statistics(
    curated: DataFrame,
    *,
    negative_placeholders: Sequence[str] = TEXT_NEGATIVE_PLACEHOLDERS,
    positive_placeholders: Sequence[str] = TEXT_POSITIVE_PLACEHOLDERS,
    with_cities: bool = False,
) -> DataFrame:
    """Review counts, reviewer score range and mean, position and mean extra scoring.

    ``with_cities`` adds ``Cities``, the sorted distinct non-NULL cities of the
    name's rows, collected in the same aggregates.

    Two aggregation levels: a hash aggregate of additive partials per
    (hotel, lat, lng) over all rows, then per hotel over those few rows, where
    the smallest position is picked.
    """
    score = F.col(REVIEWER_SCORE).try_cast(EXACT_SUM_TYPE)
    partials = curated.groupBy(HOTEL_NAME, LAT, LNG).agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(is_real_text(POSITIVE, positive_placeholders)).alias("_pos"),
        count_where(is_real_text(NEGATIVE, negative_placeholders)).alias("_neg"),
        F.max(REVIEWER_SCORE).alias("_max"),
        F.min(REVIEWER_SCORE).alias("_min"),
        F.sum(score).alias("_score_sum"),
        F.count(score).alias("_score_n"),
        F.sum(ADDITIONAL_SCORING).alias("_extra_sum"),
        F.count(ADDITIONAL_SCORING).alias("_extra_n"),
        *([F.collect_set(CITY).alias("_cities")] if with_cities else []),
    )
    cities = (
        [F.sort_array(F.array_distinct(F.flatten(F.collect_list("_cities")))).alias("Cities")]
        if with_cities
        else []
    )
    return (
        partials.groupBy(HOTEL_NAME)
        .agg(
            *cities,
            F.sum("_n").cast("long").alias("Total_Reviews"),
            F.sum("_pos").cast("long").alias("Total_Positive_Reviews"),
            F.sum("_neg").cast("long").alias("Total_Negative_Reviews"),
            F.max("_max").alias("Max_Reviewer_Score"),
            F.min("_min").alias("Min_Reviewer_Score"),
            F.try_divide(F.sum("_score_sum").cast("double"), F.sum("_score_n")).alias(
                "Avg_Reviewer_Score"
            ),
            smallest(LAT, LNG).alias("p"),
            F.try_divide(F.sum("_extra_sum"), F.sum("_extra_n")).alias(
                "Avg_Additional_Number_of_Scoring"
            ),
        )
        .withColumns({"Latitude": F.col("p.lat"), "Longitude": F.col("p.lng")})
        .select(*STATISTICS_COLUMNS, *(["Cities"] if with_cities else []))
    )


def running_hotel_statistics(curated: DataFrame) -> DataFrame:
    """The same statistics in a single aggregate, as a stream keeps them."""
    return (
        curated.groupBy(HOTEL_NAME)
        .agg(
            F.count(F.lit(1)).alias("Total_Reviews"),
            count_where(is_real_text(POSITIVE, TEXT_POSITIVE_PLACEHOLDERS)).alias("Total_Positive_Reviews"),
            count_where(is_real_text(NEGATIVE, TEXT_NEGATIVE_PLACEHOLDERS)).alias("Total_Negative_Reviews"),
            F.max(REVIEWER_SCORE).alias("Max_Reviewer_Score"),
            F.min(REVIEWER_SCORE).alias("Min_Reviewer_Score"),
            mean_of(REVIEWER_SCORE, exact=True).alias("Avg_Reviewer_Score"),
            smallest(LAT, LNG).alias("p"),
            mean_of(ADDITIONAL_SCORING).alias("Avg_Additional_Number_of_Scoring"),
        )
        .withColumns({"Latitude": F.col("p.lat"), "Longitude": F.col("p.lng")})
        .select(STATISTICS_COLUMNS)
    )


def only_hotels(curated: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of the given hotels, matched by exact name; filtering comes first so
    the predicate reaches the scan."""
    return curated.where(F.col(HOTEL_NAME).isin(list(dict.fromkeys(names))))


def compare_hotels(curated: DataFrame, names: Sequence[str]) -> DataFrame:
    """Hotel statistics for the given hotel names (unknown names give no row)."""
    return hotel_statistics(only_hotels(curated, names))


def latest_review_per_hotel(curated: DataFrame) -> DataFrame:
    """Each hotel's most recent review (smallest days since review).

    Ties go to the smallest positive, then negative text (NULL first), and both
    texts come from the same row. Rows without a day count are ignored. One
    aggregate finds the row: partial minima keep one candidate per hotel and task.
    """
    return (
        curated.where(F.col(DAYS_SINCE).isNotNull())
        .groupBy(HOTEL_NAME)
        .agg(smallest(DAYS_SINCE, POSITIVE, NEGATIVE).alias("r"))
        .select(
            HOTEL_NAME,
            F.col(f"r.{DAYS_SINCE}").alias(DAYS_SINCE),
            F.col(f"r.{POSITIVE}").alias(POSITIVE),
            F.col(f"r.{NEGATIVE}").alias(NEGATIVE),
        )
    )


def latest_reviews_for_hotels(curated: DataFrame, names: Sequence[str]) -> DataFrame:
    """Latest review of the given hotels, named for a side-by-side view."""
    return latest_review_per_hotel(only_hotels(curated, names)).select(
        HOTEL_NAME,
        F.col(DAYS_SINCE).alias("DSR"),
        F.col(POSITIVE).alias("Positive"),
        F.col(NEGATIVE).alias("Negative"),
    )


def rows_at_maximum(curated: DataFrame, value_column: str, text_column: str) -> DataFrame:
    """Every row whose value equals the column's maximum, ties and repeats kept.

    The maximum is a one-row global aggregate, so broadcasting it is bounded by
    construction and the table is scanned without a shuffle.
    """
    top = curated.agg(F.max(value_column).alias("_max"))
    return curated.join(
        F.broadcast(top), F.col(value_column) == F.col("_max"), "inner"
    ).select(REVIEW_ID, text_column, value_column)


def longest_positive_reviews(curated: DataFrame) -> DataFrame:
    """Every positive text at the largest supplied positive word count."""
    return rows_at_maximum(curated, POSITIVE_WORDS, POSITIVE)


def longest_negative_reviews(curated: DataFrame) -> DataFrame:
    """Every negative text at the largest supplied negative word count."""
    return rows_at_maximum(curated, NEGATIVE_WORDS, NEGATIVE)

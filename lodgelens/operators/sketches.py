"""Approximate answers in bounded memory, from Spark's own sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.words import WORD, review_words
from lodgelens.schema import CITY, HOTEL_NAME, NATIONALITY

DEFAULT_RELATIVE_SD = 0.01


def approx_hotels_per_city(curated: DataFrame, rsd: float = DEFAULT_RELATIVE_SD) -> DataFrame:
    """Estimated distinct hotels per city (HyperLogLog++)."""
    return curated.groupBy(CITY).agg(
        F.approx_count_distinct(HOTEL_NAME, rsd).alias("Number_Hotel_Estimate")
    )


def approx_nationalities_per_city(
    curated: DataFrame, rsd: float = DEFAULT_RELATIVE_SD
) -> DataFrame:
    """Estimated distinct nationalities per city (HyperLogLog++)."""
    return curated.groupBy(CITY).agg(
        F.approx_count_distinct(NATIONALITY, rsd).alias("Different_Nationality_Estimate")
    )


def approx_distinct_words(curated: DataFrame, rsd: float = DEFAULT_RELATIVE_SD) -> DataFrame:
    """Estimated size of the review vocabulary (HyperLogLog++)."""
    return review_words(curated, keep=()).agg(
        F.approx_count_distinct(WORD, rsd).alias("Distinct_Words_Estimate")
    )


def approx_top_words(
    curated: DataFrame, *, report: int = 100, support: float = 0.01, tracked: int = 10_000
) -> DataFrame:
    """Frequent words with estimated counts, from Spark's frequent-items sketch.

    The sketch tracks at most ``tracked`` words in each task, whatever the vocabulary. Every
    word with a share of at least ``support`` of all occurrences is reported, no word below
    three quarters of that is, and at most ``report`` rows come out.
    """
    if tracked * support < 8:
        raise ValueError("tracked must be at least 8 / support, or estimates are too coarse for it")
    top = review_words(curated, keep=()).agg(
        F.expr(f"approx_top_k({WORD}, {report}, {tracked})").alias("top"), F.count(F.lit(1)).alias("occurrences")
    )
    return (
        top.select(F.inline("top"), "occurrences")
        .where(F.col("count") >= 0.75 * support * F.col("occurrences"))
        .select(F.col("item").alias(WORD), F.col("count").cast("long").alias("Frequency_Estimate"))
    )

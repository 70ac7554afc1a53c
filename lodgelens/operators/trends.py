"""Calendar summaries: per year, per year and month, and per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.parsing import season_of_month
from lodgelens.operators.aggregates import EXACT_SUM_TYPE, mean_of
from lodgelens.schema import (
    AVERAGE_SCORE,
    HOTEL_NAME,
    MONTH,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    REVIEWER_SCORE,
    YEAR,
)

PERIOD = [YEAR, MONTH]


def reviews_by_year(curated: DataFrame) -> DataFrame:
    """Reviews per year, NULL year first."""
    return curated.groupBy(YEAR).agg(F.count(F.lit(1)).alias("count")).orderBy(YEAR)


def reviews_by_month(curated: DataFrame) -> DataFrame:
    """Reviews per year and month, NULL date first."""
    return curated.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("count")).orderBy(*PERIOD)


def avg_score_by_year(curated: DataFrame, score_column: str = AVERAGE_SCORE) -> DataFrame:
    """Mean score per year, weighted by review."""
    return curated.groupBy(YEAR).agg(mean_of(score_column, exact=True).alias(score_column)).orderBy(YEAR)


def avg_score_by_month(curated: DataFrame, score_column: str = AVERAGE_SCORE) -> DataFrame:
    """Mean score per year and month, weighted by review."""
    return (
        curated.groupBy(*PERIOD).agg(mean_of(score_column, exact=True).alias(score_column)).orderBy(*PERIOD)
    )


def avg_positive_words_by_month(curated: DataFrame) -> DataFrame:
    """Mean supplied positive word count per month, placeholder rows included."""
    return (
        curated.groupBy(*PERIOD).agg(mean_of(POSITIVE_WORDS).alias("Avarage")).orderBy(*PERIOD)
    )


def avg_negative_words_by_month(curated: DataFrame) -> DataFrame:
    """Mean supplied negative word count per month, placeholder rows included."""
    return (
        curated.groupBy(*PERIOD).agg(mean_of(NEGATIVE_WORDS).alias("Avarage")).orderBy(*PERIOD)
    )


def period_report(curated: DataFrame) -> DataFrame:
    """Count, mean hotel score and mean supplied word counts per month in one pass."""
    return (
        curated.groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("count"),
            mean_of(AVERAGE_SCORE, exact=True).alias("avg_score"),
            mean_of(POSITIVE_WORDS).alias("avg_positive_words"),
            mean_of(NEGATIVE_WORDS).alias("avg_negative_words"),
        )
        .orderBy(*PERIOD)
    )


def season_summary(curated: DataFrame, score_column: str = AVERAGE_SCORE) -> DataFrame:
    """Reviews and mean hotel score per season over all years, by season name."""
    return (
        curated.groupBy(season_of_month(MONTH).alias("Season"))
        .agg(F.count(F.lit(1)).alias("Total"), mean_of(score_column, exact=True).alias("AScore"))
        .orderBy("Season")
    )


def hotel_score_trend(curated: DataFrame, months: int = 3) -> DataFrame:
    """Each hotel's monthly reviewer score, its mean over recent months, and that of a year before.

    Reviews are first summed per hotel and month. The windows run over those few rows by calendar
    month, so months without reviews add nothing and are not replaced by earlier ones.
    """
    score = F.col(REVIEWER_SCORE).try_cast(EXACT_SUM_TYPE)
    rated = curated.where(F.col(YEAR).isNotNull() & F.col(REVIEWER_SCORE).isNotNull())
    monthly = rated.groupBy(HOTEL_NAME, *PERIOD).agg(F.count(F.lit(1)).alias("Reviews"), F.sum(score).alias("_sum"))
    calendar = Window.partitionBy(HOTEL_NAME).orderBy(F.col(YEAR) * 12 + F.col(MONTH))
    recent, year_before = calendar.rangeBetween(1 - months, 0), calendar.rangeBetween(-12, -12)
    mean = lambda total, count: total.cast("double") / count
    return monthly.withColumn(
        "Three_Month_Avg", mean(F.sum("_sum").over(recent), F.sum("Reviews").over(recent))
    ).select(
        HOTEL_NAME,
        *PERIOD,
        "Reviews",
        mean(F.col("_sum"), F.col("Reviews")).alias("Avg_Reviewer_Score"),
        "Three_Month_Avg",
        F.max("Three_Month_Avg").over(year_before).alias("Year_Before_Avg"),
    )

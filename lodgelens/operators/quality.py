"""How usable a raw review export is, before any of it is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import parsing as P
from lodgelens.functions.text import WHITESPACE_RUN
from lodgelens.schema import (
    DAYS_SINCE,
    INT_COLUMNS,
    LAT,
    LNG,
    NEGATIVE,
    NEGATIVE_WORDS,
    NO_NEGATIVE,
    NO_POSITIVE,
    POSITIVE,
    POSITIVE_WORDS,
    REVIEW_DATE,
    REVIEW_ID,
    SCORE_COLUMNS,
)


def export_quality_report(raw: DataFrame) -> DataFrame:
    """Missing and unreadable values of every typed column, with its most frequent unreadable text.

    One scan turns each row into a verdict per column. Equal verdicts are counted before the
    shuffle, so only distinct unreadable texts move. Every column has a row, also if it is clean.
    """
    typed = {
        **{name: P.lenient_int(name) for name in INT_COLUMNS},
        **{name: P.lenient_double(name) for name in (*SCORE_COLUMNS, LAT, LNG)},
        REVIEW_DATE: P.parse_review_date(REVIEW_DATE),
        DAYS_SINCE: P.first_digit_run(DAYS_SINCE),
    }
    verdicts = []
    for name, value in typed.items():
        missing = F.col(name).isNull() | (F.trim(F.col(name)) == "")
        invalid = F.when(~missing & value.isNull(), F.col(name))
        verdicts.append(F.struct(F.lit(name).alias("column_name"), missing.alias("missing"), invalid.alias("invalid")))
    counts = raw.select(F.inline(F.array(*verdicts))).groupBy("column_name", "missing", "invalid").agg(F.count(F.lit(1)).alias("n"))
    unreadable = F.when(F.col("invalid").isNotNull(), F.col("n"))
    report = counts.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("missing"), F.col("n"))).alias("missing_rows"),
        F.sum(unreadable).alias("invalid_rows"),
        F.min(F.when(F.col("invalid").isNotNull(), F.struct(-F.col("n"), "invalid"))).alias("top"),
    )
    names = raw.sparkSession.createDataFrame([(name,) for name in typed], "column_name string")
    figures = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("total_rows", "missing_rows", "invalid_rows")]
    return names.join(report, "column_name", "left").select("column_name", *figures, F.col("top.invalid").alias("top_invalid"))


def contradictory_reviews(curated: DataFrame, export_date: str) -> DataFrame:
    """Curated rows whose word counts or age contradict their own text or date, one row per contradiction."""
    def words(text: str, placeholder: str):
        found = F.size(F.array_remove(F.split(text, WHITESPACE_RUN), ""))
        return F.when(F.col(text).isNull() | (F.col(text) == placeholder), F.lit(0)).otherwise(found)

    checks = {
        "positive_words": (F.col(POSITIVE_WORDS), words(POSITIVE, NO_POSITIVE)),
        "negative_words": (F.col(NEGATIVE_WORDS), words(NEGATIVE, NO_NEGATIVE)),
        "days": (F.col(DAYS_SINCE), F.date_diff(F.lit(export_date).cast("date"), F.col(REVIEW_DATE))),
    }
    rows = [
        F.struct(F.lit(name).alias("contradiction"), given.alias("given"), expected.alias("expected"))
        for name, (given, expected) in checks.items()
    ]
    return curated.select(REVIEW_ID, F.inline(F.array(*rows))).where("given <> expected")

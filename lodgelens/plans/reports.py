"""Composite reports: overview, per city, per hotel and two-hotel comparison.

Reports combine aggregates that share a key. Per-hotel reports compute
statistics, cities and the latest review in a single grouped aggregate; per-city
and whole-table reports join small per-key results (one row per city, or one
row in total).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.text import review_text, words_of
from lodgelens.operators import words as W
from lodgelens.operators.aggregates import explode_elements
from lodgelens.operators.hotels import (
    STATISTICS_COLUMNS,
    hotel_statistics,
    latest_review_per_hotel,
    only_hotels,
)
from lodgelens.operators.places import city_summary
from lodgelens.plans.hotels import busiest_hotels
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.schema import (
    CITY,
    COUNTRY,
    DAYS_SINCE,
    HOTEL_NAME,
    NATIONALITY,
    NEGATIVE,
    POSITIVE,
    TAGS,
)
from lodgelens.plans.sql_curated import CURATED_CTE, REVIEW_WORDS_SQL


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview_of(curated(spark, data_dir))


def overview_of(df: DataFrame) -> DataFrame:
    """One row: reviews, hotels, countries, nationalities, top and bottom word, top tag.

    Words and tags come from one scan: both are exploded into (kind, token) rows
    and counted in one aggregate, and a single global aggregate picks the top
    and bottom word and the top tag with conditional struct minima.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("Total_Reviews"),
        (
            F.count_distinct(HOTEL_NAME)
            + F.coalesce(F.max(F.col(HOTEL_NAME).isNull().cast("int")), F.lit(0))
        ).cast("long").alias("Number_Hotel"),
        F.count_distinct(COUNTRY).alias("Number_Country"),
        F.count_distinct(NATIONALITY).alias("Total_Nationality"),
    )
    lists = df.select(
        F.inline(
            F.array(
                F.struct(F.lit("word").alias("kind"), words_of(review_text()).alias("items")),
                F.struct(F.lit("tag").alias("kind"), F.col(TAGS).alias("items")),
            )
        )
    )
    counts = (
        explode_elements(lists, F.col("items"), "token", ("kind",))
        .groupBy("kind", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def pick(kind: str, most: bool):
        value = -F.col("n") if most else F.col("n")
        return F.min(
            F.when(F.col("kind") == F.lit(kind), F.struct(value.alias("v"), F.col("token").alias("t")))
        )

    extremes = counts.agg(
        pick("word", True).alias("top"),
        pick("word", False).alias("bottom"),
        pick("tag", True).alias("tag"),
    ).select(
        F.col("top.t").alias("most_word"),
        F.col("bottom.t").alias("least_word"),
        F.col("tag.t").alias("most_tag"),
    )
    # Both sides are global aggregates of exactly one row.
    return totals.crossJoin(F.broadcast(extremes)).select(
        F.col("Total_Reviews").cast("long"),
        "Number_Hotel",
        F.col("Number_Country").cast("long"),
        F.col("Total_Nationality").cast("long"),
        "most_word",
        "least_word",
        "most_tag",
    )


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_of(curated(spark, data_dir))


def cities_of(df: DataFrame) -> DataFrame:
    """Per known city: summary, nationalities, tied top words and the rarest word."""
    df = df.where(F.col(CITY).isNotNull())
    by_city = W.word_frequency_by_city(df)
    top = W.most_used_words_by_city(by_city).groupBy(CITY).agg(
        F.sort_array(F.collect_list("Words")).alias("Most_Used_Words"),
        F.max(W.FREQUENCY).alias("Most_Frequency"),
    )
    least = W.least_used_word_by_city(by_city).select(
        CITY,
        F.col("Words").alias("Least_Used_Word"),
        F.col(W.FREQUENCY).alias("Least_Frequency"),
    )
    return (
        city_summary(df, with_nationalities=True)
        .join(top, CITY, "left")
        .join(least, CITY, "left")
        .select(
            CITY,
            "Total_Reviews",
            "Number_Hotel",
            "Average_Score",
            "TotalN",
            "TotalP",
            "Different_Nationality",
            "Most_Used_Words",
            F.col("Most_Frequency").cast("long"),
            "Least_Used_Word",
            F.col("Least_Frequency").cast("long"),
        )
        .orderBy(CITY)
    )


def _profiles(df: DataFrame, *, with_cities: bool) -> DataFrame:
    """Hotel statistics, optional city list and latest review, joined per hotel.

    Statistics use the two-level hash aggregate of ``hotel_statistics`` and the
    latest review the day-first pick of ``latest_review_per_hotel``; both sides
    hold one row per hotel.
    """
    stats = hotel_statistics(df, with_cities=with_cities)
    latest = latest_review_per_hotel(df).select(
        HOTEL_NAME,
        F.col(DAYS_SINCE).alias("DSR"),
        F.col(POSITIVE).alias("Positive"),
        F.col(NEGATIVE).alias("Negative"),
    )
    return stats.join(latest, HOTEL_NAME, "left")


def hotel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles_of(curated(spark, data_dir))


def profiles_of(df: DataFrame) -> DataFrame:
    """One row per hotel name: statistics, its cities and its most recent review."""
    return _profiles(df, with_cities=True).select(
        *STATISTICS_COLUMNS, "Cities", "DSR", "Positive", "Negative"
    )


def hotel_comparison(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Statistics and latest review of two hotels; by default the two busiest."""
    df = curated(spark, data_dir)
    chosen = names if names is not None else busiest_hotels(df)
    return _profiles(only_hotels(df, chosen), with_cities=False).select(
        *STATISTICS_COLUMNS, "DSR", "Positive", "Negative"
    )


# Reference SQL (DuckDB) for the reports above.

OVERVIEW_REPORT_SQL = CURATED_CTE + f"""
, words AS ({REVIEW_WORDS_SQL.replace(CURATED_CTE, "")}),
f AS (SELECT word, count(*) AS Frequency FROM words GROUP BY word),
t AS (SELECT word, count(*) AS c FROM (SELECT unnest(Tags) AS word FROM curated) GROUP BY word)
SELECT count(*) AS Total_Reviews,
       (SELECT count(*) FROM (SELECT DISTINCT Hotel_Name FROM curated)) AS Number_Hotel,
       count(DISTINCT Country_Hotel) AS Number_Country,
       count(DISTINCT Reviewer_Nationality) AS Total_Nationality,
       (SELECT word FROM f ORDER BY Frequency DESC, word LIMIT 1) AS most_word,
       (SELECT word FROM f ORDER BY Frequency, word LIMIT 1) AS least_word,
       (SELECT word FROM t ORDER BY c DESC, word LIMIT 1) AS most_tag
FROM curated
"""

CITY_REPORT_SQL = CURATED_CTE + f"""
, words AS ({REVIEW_WORDS_SQL.replace(CURATED_CTE, "")}),
f AS (SELECT City_Hotel, word, count(*) AS Frequency FROM words
      WHERE City_Hotel IS NOT NULL GROUP BY City_Hotel, word),
top AS (SELECT City_Hotel, list_sort(list(word)) AS Most_Used_Words, max(Frequency) AS Most_Frequency
        FROM (SELECT *, max(Frequency) OVER (PARTITION BY City_Hotel) AS m FROM f)
        WHERE Frequency = m GROUP BY City_Hotel),
least_word AS (SELECT City_Hotel, word AS Least_Used_Word, Frequency AS Least_Frequency FROM (
          SELECT *, row_number() OVER (PARTITION BY City_Hotel ORDER BY Frequency, word) AS rn FROM f)
        WHERE rn = 1),
summary AS (
  SELECT City_Hotel, count(*) AS Total_Reviews, count(DISTINCT Hotel_Name) AS Number_Hotel,
         avg(Average_Score) AS Average_Score,
         count(*) FILTER (WHERE Negative_Review IS NOT NULL
                          AND Negative_Review NOT IN ('No Negative', 'Nothing')) AS TotalN,
         count(*) FILTER (WHERE Positive_Review IS NOT NULL
                          AND Positive_Review NOT IN ('No Positive', 'Nothing')) AS TotalP,
         count(DISTINCT Reviewer_Nationality) AS Different_Nationality
  FROM curated WHERE City_Hotel IS NOT NULL GROUP BY City_Hotel)
SELECT s.City_Hotel, Total_Reviews, Number_Hotel, Average_Score, TotalN, TotalP,
       Different_Nationality, Most_Used_Words, Most_Frequency, Least_Used_Word, Least_Frequency
FROM summary s LEFT JOIN top USING (City_Hotel) LEFT JOIN least_word USING (City_Hotel)
"""

_PROFILE_SQL = """
, stats AS (
  SELECT Hotel_Name, count(*) AS Total_Reviews,
         count(*) FILTER (WHERE Positive_Review IS NOT NULL AND Positive_Review <> 'No Positive')
           AS Total_Positive_Reviews,
         count(*) FILTER (WHERE Negative_Review IS NOT NULL AND Negative_Review <> 'No Negative')
           AS Total_Negative_Reviews,
         max(Reviewer_Score) AS Max_Reviewer_Score, min(Reviewer_Score) AS Min_Reviewer_Score,
         avg(Reviewer_Score) AS Avg_Reviewer_Score,
         avg(Additional_Number_of_Scoring) AS Avg_Additional_Number_of_Scoring,
         list_sort(list(DISTINCT City_Hotel) FILTER (WHERE City_Hotel IS NOT NULL)) AS Cities
  FROM picked GROUP BY Hotel_Name),
pos AS (SELECT Hotel_Name, lat AS Latitude, lng AS Longitude FROM (
          SELECT Hotel_Name, lat, lng,
                 row_number() OVER (PARTITION BY Hotel_Name ORDER BY lat, lng) AS rn
          FROM picked) WHERE rn = 1),
latest AS (SELECT Hotel_Name, days_since_review AS DSR, Positive_Review AS Positive,
                  Negative_Review AS Negative FROM (
          SELECT *, row_number() OVER (PARTITION BY Hotel_Name
                    ORDER BY days_since_review, Positive_Review NULLS FIRST,
                             Negative_Review NULLS FIRST) AS rn
          FROM picked WHERE days_since_review IS NOT NULL) WHERE rn = 1)
SELECT s.Hotel_Name, Total_Reviews, Total_Positive_Reviews, Total_Negative_Reviews,
       Max_Reviewer_Score, Min_Reviewer_Score, Avg_Reviewer_Score, Latitude, Longitude,
       Avg_Additional_Number_of_Scoring, {cities}DSR, Positive, Negative
FROM stats s JOIN pos USING (Hotel_Name) LEFT JOIN latest USING (Hotel_Name)
"""
HOTEL_PROFILES_SQL = (
    CURATED_CTE + ", picked AS (SELECT * FROM curated)" + _PROFILE_SQL.format(cities="Cities, ")
)
BUSIEST_HOTELS_COMPARISON_SQL = CURATED_CTE + """
, busiest AS (SELECT Hotel_Name FROM curated GROUP BY Hotel_Name ORDER BY count(*) DESC, Hotel_Name LIMIT 2),
picked AS (SELECT * FROM curated WHERE Hotel_Name IN (SELECT Hotel_Name FROM busiest))
""" + _PROFILE_SQL.format(cities="")

"""Per-hotel jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import hotels as H
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.schema import HOTEL_NAME
from lodgelens.plans.sql_curated import CURATED_CTE


def busiest_hotels(curated_df: DataFrame, n: int = 2) -> list[str]:
    """Names of the n hotels with the most curated rows (ties by name).

    A grouped count followed by a top-n; only n names reach the driver.
    """
    rows = (
        curated_df.groupBy(HOTEL_NAME)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(HOTEL_NAME).asc())
        .limit(n)
        .collect()
    )
    return [r[HOTEL_NAME] for r in rows]


def hotel_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hotel_locations(curated(spark, data_dir))


def hotel_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hotel_average_score(curated(spark, data_dir))


def hotel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hotel_statistics(curated(spark, data_dir))


def compare_hotels(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Statistics of two hotels; by default the two busiest ones."""
    df = curated(spark, data_dir)
    return H.compare_hotels(df, names if names is not None else busiest_hotels(df))


def latest_review_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_review_per_hotel(curated(spark, data_dir))


def latest_reviews_for_hotels(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Latest review of the given hotels, named for a side-by-side view."""
    df = curated(spark, data_dir)
    return H.latest_reviews_for_hotels(df, names if names is not None else busiest_hotels(df))


def longest_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive text at the largest supplied positive word count."""
    return H.longest_positive_reviews(curated(spark, data_dir))


def longest_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every negative text at the largest supplied negative word count."""
    return H.longest_negative_reviews(curated(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

HOTEL_LOCATIONS_SQL = CURATED_CTE + """
SELECT Hotel_Name, lat, lng FROM (
  SELECT Hotel_Name, lat, lng,
         row_number() OVER (PARTITION BY Hotel_Name ORDER BY lat, lng) AS rn
  FROM curated) WHERE rn = 1
"""
HOTEL_AVERAGE_SCORE_SQL = CURATED_CTE + """
SELECT Hotel_Name, avg(Average_Score) AS Average_Score
FROM curated GROUP BY Hotel_Name
ORDER BY Average_Score DESC NULLS LAST, Hotel_Name
"""
HOTEL_STATISTICS_BODY_SQL = """
SELECT s.Hotel_Name, Total_Reviews, Total_Positive_Reviews, Total_Negative_Reviews,
       Max_Reviewer_Score, Min_Reviewer_Score, Avg_Reviewer_Score,
       p.lat AS Latitude, p.lng AS Longitude, Avg_Additional_Number_of_Scoring
FROM (
  SELECT Hotel_Name, count(*) AS Total_Reviews,
         count(*) FILTER (WHERE Positive_Review IS NOT NULL AND Positive_Review <> 'No Positive')
           AS Total_Positive_Reviews,
         count(*) FILTER (WHERE Negative_Review IS NOT NULL AND Negative_Review <> 'No Negative')
           AS Total_Negative_Reviews,
         max(Reviewer_Score) AS Max_Reviewer_Score, min(Reviewer_Score) AS Min_Reviewer_Score,
         avg(Reviewer_Score) AS Avg_Reviewer_Score,
         avg(Additional_Number_of_Scoring) AS Avg_Additional_Number_of_Scoring
  FROM picked GROUP BY Hotel_Name) s
JOIN (
  SELECT Hotel_Name, lat, lng FROM (
    SELECT Hotel_Name, lat, lng,
           row_number() OVER (PARTITION BY Hotel_Name ORDER BY lat, lng) AS rn
    FROM picked) WHERE rn = 1) p
ON s.Hotel_Name = p.Hotel_Name
"""
HOTEL_STATISTICS_SQL = CURATED_CTE + ", picked AS (SELECT * FROM curated)\n" + HOTEL_STATISTICS_BODY_SQL
BUSIEST_TWO_CTE = """, busiest AS (
  SELECT Hotel_Name FROM curated GROUP BY Hotel_Name
  ORDER BY count(*) DESC, Hotel_Name LIMIT 2),
picked AS (SELECT * FROM curated WHERE Hotel_Name IN (SELECT Hotel_Name FROM busiest))
"""
BUSIEST_HOTELS_STATISTICS_SQL = CURATED_CTE + BUSIEST_TWO_CTE + HOTEL_STATISTICS_BODY_SQL
LATEST_REVIEW_BODY_SQL = """
SELECT Hotel_Name, days_since_review, Positive_Review, Negative_Review FROM (
  SELECT Hotel_Name, days_since_review, Positive_Review, Negative_Review,
         row_number() OVER (PARTITION BY Hotel_Name
                            ORDER BY days_since_review, Positive_Review NULLS FIRST,
                                     Negative_Review NULLS FIRST) AS rn
  FROM picked WHERE days_since_review IS NOT NULL) WHERE rn = 1
"""
LATEST_REVIEW_PER_HOTEL_SQL = (
    CURATED_CTE + ", picked AS (SELECT * FROM curated)\n" + LATEST_REVIEW_BODY_SQL
)
BUSIEST_HOTELS_LATEST_REVIEWS_SQL = (
    CURATED_CTE
    + BUSIEST_TWO_CTE
    + "SELECT Hotel_Name, days_since_review AS DSR, Positive_Review AS Positive, "
    + "Negative_Review AS Negative FROM ("
    + LATEST_REVIEW_BODY_SQL
    + ")"
)
LONGEST_POSITIVE_REVIEWS_SQL = CURATED_CTE + """
SELECT review_id, Positive_Review, Review_Total_Positive_Word_Counts FROM curated
WHERE Review_Total_Positive_Word_Counts = (SELECT max(Review_Total_Positive_Word_Counts) FROM curated)
"""
LONGEST_NEGATIVE_REVIEWS_SQL = CURATED_CTE + """
SELECT review_id, Negative_Review, Review_Total_Negative_Word_Counts FROM curated
WHERE Review_Total_Negative_Word_Counts = (SELECT max(Review_Total_Negative_Word_Counts) FROM curated)
"""

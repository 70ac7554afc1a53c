"""Calendar jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import trends as T
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.sql_curated import CURATED_CTE


def reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per year, NULL year first."""
    return T.reviews_by_year(curated(spark, data_dir))


def reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per year and month, NULL date first."""
    return T.reviews_by_month(curated(spark, data_dir))


def avg_score_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per year, weighted by review."""
    return T.avg_score_by_year(curated(spark, data_dir))


def avg_score_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per year and month, weighted by review."""
    return T.avg_score_by_month(curated(spark, data_dir))


def avg_positive_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.avg_positive_words_by_month(curated(spark, data_dir))


def avg_negative_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.avg_negative_words_by_month(curated(spark, data_dir))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.period_report(curated(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.season_summary(curated(spark, data_dir))


def hotel_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviewer score of each hotel, over three months and against the year before."""
    return T.hotel_score_trend(curated(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

REVIEWS_BY_YEAR_SQL = CURATED_CTE + """
SELECT Review_Year, count(*) AS count FROM curated GROUP BY Review_Year ORDER BY Review_Year NULLS FIRST
"""
REVIEWS_BY_MONTH_SQL = CURATED_CTE + """
SELECT Review_Year, Review_Month, count(*) AS count FROM curated
GROUP BY Review_Year, Review_Month ORDER BY Review_Year NULLS FIRST, Review_Month NULLS FIRST
"""
AVG_SCORE_BY_YEAR_SQL = CURATED_CTE + """
SELECT Review_Year, avg(Average_Score) AS Average_Score FROM curated
GROUP BY Review_Year ORDER BY Review_Year NULLS FIRST
"""
AVG_SCORE_BY_MONTH_SQL = CURATED_CTE + """
SELECT Review_Year, Review_Month, avg(Average_Score) AS Average_Score FROM curated
GROUP BY Review_Year, Review_Month ORDER BY Review_Year NULLS FIRST, Review_Month NULLS FIRST
"""
AVG_POSITIVE_WORDS_BY_MONTH_SQL = CURATED_CTE + """
SELECT Review_Year, Review_Month, avg(Review_Total_Positive_Word_Counts) AS Avarage FROM curated
GROUP BY Review_Year, Review_Month ORDER BY Review_Year NULLS FIRST, Review_Month NULLS FIRST
"""
AVG_NEGATIVE_WORDS_BY_MONTH_SQL = CURATED_CTE + """
SELECT Review_Year, Review_Month, avg(Review_Total_Negative_Word_Counts) AS Avarage FROM curated
GROUP BY Review_Year, Review_Month ORDER BY Review_Year NULLS FIRST, Review_Month NULLS FIRST
"""
PERIOD_REPORT_SQL = CURATED_CTE + """
SELECT Review_Year, Review_Month, count(*) AS count, avg(Average_Score) AS avg_score,
       avg(Review_Total_Positive_Word_Counts) AS avg_positive_words,
       avg(Review_Total_Negative_Word_Counts) AS avg_negative_words
FROM curated GROUP BY Review_Year, Review_Month
ORDER BY Review_Year NULLS FIRST, Review_Month NULLS FIRST
"""
SEASON_SUMMARY_SQL = CURATED_CTE + """
SELECT Season, count(*) AS Total, avg(Average_Score) AS AScore FROM (
  SELECT *, CASE WHEN Review_Month BETWEEN 3 AND 5 THEN 'Spring'
                 WHEN Review_Month BETWEEN 6 AND 8 THEN 'Summer'
                 WHEN Review_Month BETWEEN 9 AND 11 THEN 'Autumn'
                 WHEN Review_Month IN (12, 1, 2) THEN 'Winter' END AS Season
  FROM curated)
GROUP BY Season ORDER BY Season NULLS FIRST
"""
HOTEL_SCORE_TREND_SQL = CURATED_CTE + """
, rated AS (SELECT Hotel_Name, Review_Year AS y, Review_Month AS m, Reviewer_Score AS s FROM curated
            WHERE Review_Date IS NOT NULL AND Reviewer_Score IS NOT NULL),
months AS (SELECT Hotel_Name, y, m, count(*) AS n, avg(s) AS mean FROM rated GROUP BY ALL),
three AS (SELECT a.Hotel_Name, a.y, a.m, avg(s) AS three FROM months a JOIN rated b
          ON a.Hotel_Name = b.Hotel_Name AND 12 * a.y + a.m - 12 * b.y - b.m BETWEEN 0 AND 2 GROUP BY ALL)
SELECT Hotel_Name, y AS Review_Year, m AS Review_Month, n AS Reviews, mean AS Avg_Reviewer_Score, t.three AS Three_Month_Avg,
       (SELECT b.three FROM three b WHERE b.Hotel_Name = t.Hotel_Name AND b.y = t.y - 1 AND b.m = t.m) AS Year_Before_Avg
FROM months JOIN three t USING (Hotel_Name, y, m)
"""

"""Per-city jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import places as PL
from lodgelens.operators import sketches as SK
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.sql_curated import CURATED_CTE


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.city_summary(curated(spark, data_dir))


def nationalities_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewer nationalities per city, by city."""
    return PL.nationalities_per_city(curated(spark, data_dir))


def approx_hotels_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_hotels_per_city(curated(spark, data_dir))


def approx_nationalities_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_nationalities_per_city(curated(spark, data_dir))


# Reference SQL (DuckDB) for the exact jobs above.

CITY_SUMMARY_SQL = CURATED_CTE + """
SELECT City_Hotel,
       count(*) AS Total_Reviews,
       count(DISTINCT Hotel_Name) AS Number_Hotel,
       avg(Average_Score) AS Average_Score,
       count(*) FILTER (WHERE Negative_Review IS NOT NULL
                        AND Negative_Review NOT IN ('No Negative', 'Nothing')) AS TotalN,
       count(*) FILTER (WHERE Positive_Review IS NOT NULL
                        AND Positive_Review NOT IN ('No Positive', 'Nothing')) AS TotalP
FROM curated GROUP BY City_Hotel
"""
NATIONALITIES_PER_CITY_SQL = CURATED_CTE + """
SELECT City_Hotel, count(DISTINCT Reviewer_Nationality) AS Different_Nationality
FROM curated GROUP BY City_Hotel
"""

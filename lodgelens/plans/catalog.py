"""Catalogue jobs: distinct lists, pattern lookups and whole-table counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import catalog as K
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.sql_curated import CURATED_CTE


def distinct_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotel names."""
    return K.distinct_hotels(curated(spark, data_dir))


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tags over all parsed tag lists."""
    return K.distinct_tags(curated(spark, data_dir))


def distinct_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.distinct_nationalities(curated(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotel countries, NULL included when present."""
    return K.distinct_countries(curated(spark, data_dir))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotel cities, NULL included when present."""
    return K.distinct_cities(curated(spark, data_dir))


def hotels_by_country(spark: SparkSession, data_dir: str, pattern: str = "United%") -> DataFrame:
    """Hotels whose country matches a case-sensitive LIKE pattern."""
    return K.hotels_by_country(curated(spark, data_dir), pattern)


def hotels_by_city(spark: SparkSession, data_dir: str, pattern: str = "Par%") -> DataFrame:
    """Hotels whose city matches a case-sensitive LIKE pattern."""
    return K.hotels_by_city(curated(spark, data_dir), pattern)


def count_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of curated rows."""
    return K.count_reviews(curated(spark, data_dir))


def count_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.count_hotels(curated(spark, data_dir))


def count_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct (trimmed) reviewer nationalities."""
    return K.count_nationalities(curated(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

DISTINCT_HOTELS_SQL = CURATED_CTE + "SELECT DISTINCT Hotel_Name FROM curated"
DISTINCT_TAGS_SQL = CURATED_CTE + "SELECT DISTINCT unnest(Tags) AS Tag FROM curated"
DISTINCT_NATIONALITIES_SQL = CURATED_CTE + "SELECT DISTINCT Reviewer_Nationality FROM curated"
DISTINCT_COUNTRIES_SQL = CURATED_CTE + "SELECT DISTINCT Country_Hotel FROM curated"
DISTINCT_CITIES_SQL = CURATED_CTE + "SELECT DISTINCT City_Hotel FROM curated"
HOTELS_IN_UNITED_COUNTRIES_SQL = (
    CURATED_CTE + "SELECT DISTINCT Hotel_Name FROM curated WHERE Country_Hotel LIKE 'United%'"
)
HOTELS_IN_PAR_CITIES_SQL = (
    CURATED_CTE + "SELECT DISTINCT Hotel_Name FROM curated WHERE City_Hotel LIKE 'Par%'"
)
REVIEW_COUNT_SQL = CURATED_CTE + "SELECT count(*) AS Total_Reviews FROM curated"
HOTEL_COUNT_SQL = (
    CURATED_CTE + "SELECT count(*) AS Number_Hotel FROM (SELECT DISTINCT Hotel_Name FROM curated)"
)
NATIONALITY_COUNT_SQL = (
    CURATED_CTE + "SELECT count(DISTINCT Reviewer_Nationality) AS Total_Nationality FROM curated"
)

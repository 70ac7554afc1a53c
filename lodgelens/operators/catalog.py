"""Distinct lists, lookups and whole-table counts over curated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.aggregates import explode_elements
from lodgelens.schema import CITY, COUNTRY, HOTEL_NAME, NATIONALITY, TAGS


def distinct_values(curated: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (NULL kept as a value)."""
    return curated.select(column).distinct()


def distinct_hotels(curated: DataFrame) -> DataFrame:
    """Distinct hotel names."""
    return distinct_values(curated, HOTEL_NAME)


def distinct_countries(curated: DataFrame) -> DataFrame:
    """Distinct hotel countries, NULL included when present."""
    return distinct_values(curated, COUNTRY)


def distinct_cities(curated: DataFrame) -> DataFrame:
    """Distinct hotel cities, NULL included when present."""
    return distinct_values(curated, CITY)


def distinct_nationalities(curated: DataFrame) -> DataFrame:
    """Distinct trimmed nationalities (curated rows already hold them trimmed)."""
    return distinct_values(curated, NATIONALITY)


def distinct_tags(curated: DataFrame) -> DataFrame:
    """Distinct tags over all parsed tag lists."""
    return explode_elements(curated, F.col(TAGS), "Tag").distinct()


def hotels_matching(curated: DataFrame, column: str, pattern: str) -> DataFrame:
    """Distinct hotel names whose column matches a case-sensitive SQL LIKE pattern."""
    return curated.where(F.col(column).like(pattern)).select(HOTEL_NAME).distinct()


def hotels_by_country(curated: DataFrame, pattern: str) -> DataFrame:
    """Hotels whose country matches a case-sensitive LIKE pattern."""
    return hotels_matching(curated, COUNTRY, pattern)


def hotels_by_city(curated: DataFrame, pattern: str) -> DataFrame:
    """Hotels whose city matches a case-sensitive LIKE pattern."""
    return hotels_matching(curated, CITY, pattern)


def count_reviews(curated: DataFrame) -> DataFrame:
    """Number of curated rows."""
    return curated.agg(F.count(F.lit(1)).alias("Total_Reviews"))


def count_hotels(curated: DataFrame) -> DataFrame:
    """Distinct hotel names, NULL counted as one value when present."""
    return distinct_hotels(curated).agg(F.count(F.lit(1)).alias("Number_Hotel"))


def count_nationalities(curated: DataFrame) -> DataFrame:
    """Number of distinct (trimmed) reviewer nationalities."""
    return curated.agg(F.count_distinct(NATIONALITY).alias("Total_Nationality"))

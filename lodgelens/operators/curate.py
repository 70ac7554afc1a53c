"""Curation: raw review text to the typed, cleaned review table.

Everything here is a narrow projection and filter, so curation adds no shuffle;
Catalyst pushes the keep-filter next to the scan and prunes columns a query does
not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import parsing as P
from lodgelens.schema import (
    AVERAGE_SCORE,
    CITY,
    COUNTRY,
    CURATED_COLUMNS,
    DAYS_SINCE,
    HOTEL_ADDRESS,
    HOTEL_NAME,
    INT_COLUMNS,
    LAT,
    LNG,
    MONTH,
    NATIONALITY,
    REVIEW_DATE,
    REVIEW_ID,
    REVIEWER_SCORE,
    SCORE_COLUMNS,
    TAGS,
    YEAR,
)


def cast_numeric_columns(raw: DataFrame) -> DataFrame:
    """Counts to int and scores to double, leniently."""
    return raw.select(
        F.col(REVIEW_ID),
        *[P.lenient_int(c).alias(c) for c in INT_COLUMNS],
        *[P.lenient_double(c).alias(c) for c in SCORE_COLUMNS],
    )


def cast_coordinates(raw: DataFrame) -> DataFrame:
    """Latitude and longitude to double degrees; 'NA' and bad text give NULL."""
    return raw.select(
        F.col(REVIEW_ID), P.lenient_double(LAT).alias(LAT), P.lenient_double(LNG).alias(LNG)
    )


def parse_review_date(raw: DataFrame) -> DataFrame:
    """Review date parsed from unpadded month/day/year text."""
    return raw.select(F.col(REVIEW_ID), P.parse_review_date(REVIEW_DATE).alias(REVIEW_DATE))


def review_year_month(raw: DataFrame) -> DataFrame:
    """Review date with its calendar year and month."""
    d = P.parse_review_date(REVIEW_DATE)
    return raw.select(
        F.col(REVIEW_ID),
        d.alias(REVIEW_DATE),
        F.year(d).alias(YEAR),
        F.month(d).alias(MONTH),
    )


def parse_days_since_review(raw: DataFrame) -> DataFrame:
    """Days since the review, from text such as '31 days'."""
    return raw.select(F.col(REVIEW_ID), P.first_digit_run(DAYS_SINCE).alias(DAYS_SINCE))


def parse_tags(raw: DataFrame) -> DataFrame:
    """Tag text parsed into a list of clean tags."""
    return raw.select(F.col(REVIEW_ID), P.parse_tags(TAGS).alias(TAGS))


def extract_country(raw: DataFrame) -> DataFrame:
    """Hotel country from the end of the address."""
    return raw.select(F.col(REVIEW_ID), P.extract_country(HOTEL_ADDRESS).alias(COUNTRY))


def extract_city(raw: DataFrame) -> DataFrame:
    """Hotel city from the address and its country."""
    located = raw.withColumn(COUNTRY, P.extract_country(HOTEL_ADDRESS))
    return located.select(F.col(REVIEW_ID), P.extract_city(HOTEL_ADDRESS, COUNTRY).alias(CITY))


def typed_reviews(raw: DataFrame) -> DataFrame:
    """All curated columns computed from raw text, before the damage filter.

    Year, month and city build on the parsed date and country. Spark compiles the whole projection
    into one method, which the JVM only interprets, several times slower, above 8,000 bytes of code.
    """
    typed = {
        REVIEW_DATE: P.parse_review_date(REVIEW_DATE),
        AVERAGE_SCORE: P.lenient_double(AVERAGE_SCORE),
        REVIEWER_SCORE: P.lenient_double(REVIEWER_SCORE),
        NATIONALITY: F.trim(F.col(NATIONALITY)),
        TAGS: P.parse_tags(TAGS),
        DAYS_SINCE: P.first_digit_run(DAYS_SINCE),
        LAT: P.lenient_double(LAT),
        LNG: P.lenient_double(LNG),
        COUNTRY: P.extract_country(HOTEL_ADDRESS),
    }
    typed.update({c: P.lenient_int(c) for c in INT_COLUMNS})
    derived = {
        YEAR: F.year(REVIEW_DATE),
        MONTH: F.month(REVIEW_DATE),
        CITY: P.extract_city(HOTEL_ADDRESS, COUNTRY),
    }
    parsed = raw.select(
        [typed[c].alias(c) if c in typed else F.col(c) for c in CURATED_COLUMNS if c not in derived]
    )
    return parsed.withColumns(derived).select(CURATED_COLUMNS)


def has_coordinates(lat: str | Column = LAT, lng: str | Column = LNG) -> Column:
    """True when both coordinates are present."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    return lat.isNotNull() & lng.isNotNull()


def has_nationality(trimmed: str | Column = NATIONALITY) -> Column:
    """True when the trimmed nationality is present and non-empty."""
    c = F.col(trimmed) if isinstance(trimmed, str) else trimmed
    return c.isNotNull() & (c != F.lit(""))


def curate(raw: DataFrame) -> DataFrame:
    """The curated review table: typed columns, damaged rows dropped, repeats kept.

    A row is kept when both coordinates parse and the trimmed reviewer
    nationality is non-empty.
    """
    return typed_reviews(raw).where(has_coordinates() & has_nationality())


def filter_damaged_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that curation keeps, columns passed through as raw text."""
    keep = has_coordinates(P.lenient_double(LAT), P.lenient_double(LNG)) & has_nationality(
        F.trim(F.col(NATIONALITY))
    )
    return raw.where(keep)


def damaged_reviews(raw: DataFrame) -> DataFrame:
    """Raw rows that curation drops, with the first failed check as the reason."""
    coords_ok = has_coordinates(P.lenient_double(LAT), P.lenient_double(LNG))
    nationality_ok = has_nationality(F.trim(F.col(NATIONALITY)))
    return raw.where(~(coords_ok & nationality_ok)).select(
        F.col(REVIEW_ID),
        F.col(HOTEL_NAME),
        F.when(~coords_ok, F.lit("coordinates")).otherwise(F.lit("nationality")).alias("reason"),
    )


def review_season(curated: DataFrame) -> DataFrame:
    """Season of each curated review's month."""
    return curated.select(
        F.col(REVIEW_ID), F.col(MONTH), P.season_of_month(MONTH).alias("Season")
    )

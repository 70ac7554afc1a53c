"""Lenient parsing of the raw review fields.

Every function returns a Column and never raises on bad input: values that do
not parse become NULL, which works with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.schema import MONTH

REVIEW_DATE_FORMAT = "M/d/yyyy"
UNITED_KINGDOM = "United Kingdom"
# Token that marks a Canary Wharf address, whose city sits further from the end.
CANARY_WHARF_POSTCODE_TAIL = "6BD"
# Offsets, counted back from the last address token, of the city token.
UK_CITY_OFFSET = 4
UK_CANARY_WHARF_CITY_OFFSET = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Letters that a cast accepts in numbers of program text, such as 1d, 2.5f and 0x1p3.
PROGRAM_NUMBER_LETTERS = "[dDfFxX]"


def lenient_int(c: str | Column) -> Column:
    """Text to int; empty, 'NA' or non-numeric text gives NULL."""
    return _col(c).try_cast("int")


def lenient_double(c: str | Column) -> Column:
    """Decimal number text to double; other text, also ``NaN`` or ``1d``, gives NULL."""
    number = _col(c).try_cast("double")
    plain = F.abs(number) < F.lit(float("inf"))  # NaN counts as larger than infinity
    return F.when(plain & ~_col(c).rlike(PROGRAM_NUMBER_LETTERS), number)


def parse_review_date(c: str | Column) -> Column:
    """Unpadded month/day/year text to a date; impossible dates give NULL."""
    return F.try_to_date(_col(c), REVIEW_DATE_FORMAT)


def first_digit_run(c: str | Column) -> Column:
    """The first run of ASCII digits as int ('31 days' -> 31); none gives NULL."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("int")


def parse_tags(c: str | Column) -> Column:
    """Bracketed, quoted tag text to a list of trimmed, non-empty tags.

    Brackets and single quotes are deleted, the rest is split on comma-space and
    every piece trimmed of spaces; NULL stays NULL. Replacing each comma with the
    spaces around it by a single quote, which no longer occurs, gives the same
    trimmed pieces without a per-element lambda or a pattern to split on.
    """
    text = _col(c)
    for mark in "[]'":
        text = F.replace(text, F.lit(mark), F.lit(""))
    text = F.trim(F.regexp_replace(text, " *, +", "'"))
    return F.array_remove(F.split(text, "'"), "")


def extract_country(c: str | Column, countries: Sequence[str] = ()) -> Column:
    """Country from the end of an address.

    'United Kingdom' when the address ends in those two words, otherwise the final
    capitalised ASCII word, otherwise NULL. Trailing spaces defeat the match.
    The final word cannot contain a space, so its pattern is matched against the
    last space-separated token only; the costlier 'United Kingdom' pattern runs
    only on addresses ending in 'Kingdom'. ``countries`` names further countries of several
    words; an address that ends in one of them is in it.
    """
    address = _col(c)
    last_token = F.substring_index(address, " ", -1)
    last_word = F.regexp_extract(last_token, r"\b([A-Z][a-z]+)\z", 1)
    is_uk = address.endswith("Kingdom") & address.rlike(r"United\s+Kingdom\z")
    named = F.when(is_uk, F.lit(UNITED_KINGDOM))
    for country in countries:
        named = named.when((address == country) | address.endswith(f" {country}"), F.lit(country))
    return named.when(last_word != F.lit(""), last_word)


def extract_city(address: str | Column, country: str | Column) -> Column:
    """City token of an address, counted back from its last space-separated token.

    UK addresses put the city four tokens before the end (six for Canary Wharf
    addresses, recognised by a token '6BD'); elsewhere the city is the token
    before the country, which may have several words. NULL when the index falls before the first token or the
    country is unknown.
    """
    address, country = _col(address), _col(country)
    tokens = F.split(address, " ")
    offset = (
        F.when(
            country == F.lit(UNITED_KINGDOM),
            F.when(
                F.array_contains(tokens, CANARY_WHARF_POSTCODE_TAIL),
                F.lit(UK_CANARY_WHARF_CITY_OFFSET),
            ).otherwise(F.lit(UK_CITY_OFFSET)),
        ).otherwise(F.size(F.split(country, " ")))
    )
    return F.when(country.isNotNull(), F.try_element_at(tokens, -offset - F.lit(1)))


def season_of_month(c: str | Column = MONTH) -> Column:
    """Meteorological season of a month number; NULL month gives NULL."""
    m = _col(c)
    return (
        F.when(m.between(3, 5), F.lit("Spring"))
        .when(m.between(6, 8), F.lit("Summer"))
        .when(m.between(9, 11), F.lit("Autumn"))
        .when(m.isin(12, 1, 2), F.lit("Winter"))
    )

"""Text expressions: placeholder checks, review words, punctuation and stop words."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.schema import NEGATIVE, POSITIVE

# Java regex: runs of white space separate words.
WHITESPACE_RUN = r"\s+"
# Sentiment terms: maximal runs of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# The 32 ASCII punctuation characters, deleted before scoring-side tokenisation.
ASCII_PUNCTUATION = string.punctuation


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real_text(c: str | Column, placeholders: Iterable[str]) -> Column:
    """True when the text is present and not exactly one of the placeholders."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(*placeholders)


def review_text(negative: str | Column = NEGATIVE, positive: str | Column = POSITIVE) -> Column:
    """Both review halves joined by one space, a NULL half skipped (both NULL gives NULL)."""
    neg, pos = _col(negative), _col(positive)
    return F.when(neg.isNull() & pos.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", neg, pos)
    )


def words_of(text: str | Column) -> Column:
    """Lower-cased words of a text split on white space, empty tokens dropped."""
    return F.array_remove(F.split(F.lower(_col(text)), WHITESPACE_RUN), "")


def strip_ascii_punctuation(text: str | Column) -> Column:
    """Delete every ASCII punctuation character."""
    return F.translate(_col(text), ASCII_PUNCTUATION, "")

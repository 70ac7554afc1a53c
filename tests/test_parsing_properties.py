"""The optimised parsing expressions against a literal implementation of each rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.functions import parsing as P

# ASCII alphabets biased towards the characters the rules care about.
TAG_CHARS = st.sampled_from(list("ab C,' []") + ["', '", ", "])
ADDRESS_CHARS = st.sampled_from(list("aZ Kk9-\t") + ["United ", "Kingdom", " France", "6BD "])


def tags_by_rule(text):
    if text is None:
        return None
    cleaned = text.translate(str.maketrans("", "", "[]'"))
    return [p.strip(" ") for p in cleaned.split(", ") if p.strip(" ") != ""]


def country_by_rule(address):
    if address is None:
        return None
    if re.search(r"United[ \t\n\x0b\f\r]+Kingdom\Z", address):
        return "United Kingdom"
    m = re.search(r"\b([A-Z][a-z]+)\Z", address, flags=re.ASCII)
    return m.group(1) if m else None


def city_by_rule(address, country):
    if address is None or country is None:
        return None
    tokens = address.split(" ")
    n = len(tokens)
    if country == "United Kingdom":
        off = 6 if "6BD" in tokens else 4
    else:
        off = 1
    i = n - 1 - off
    return tokens[i] if i >= 0 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(TAG_CHARS, max_size=12).map("".join)), min_size=1, max_size=30))
def test_tag_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.parse_tags("t")).collect()]
    assert got == [tags_by_rule(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(ADDRESS_CHARS, max_size=10).map("".join)), min_size=1, max_size=30))
def test_country_and_city_match_the_rule(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    country = P.extract_country("a")
    rows = df.select(country.alias("c"), P.extract_city("a", country).alias("city")).collect()
    for a, r in zip(addresses, rows):
        want = country_by_rule(a)
        assert r["c"] == want, a
        assert r["city"] == city_by_rule(a, want), a


TEXT_CHARS = st.sampled_from(list("aZé É!.,\t\n") + ["No Negative", "Nothing", "  ", "😀"])
DAY_CHARS = st.sampled_from(list("0123 dayusnkow\t-"))


def words_by_rule(negative, positive):
    halves = [h for h in (negative, positive) if h is not None]
    if not halves:
        return []
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", " ".join(halves).lower()) if w]


def first_digits_by_rule(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text)
    return int(m.group(0)) if m and int(m.group(0)) <= 2**31 - 1 else None


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.lists(TEXT_CHARS, max_size=8).map("".join)),
            st.one_of(st.none(), st.lists(TEXT_CHARS, max_size=8).map("".join)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_review_words_match_the_rule(spark, pairs):
    from lodgelens.functions.text import review_text, words_of

    df = spark.createDataFrame(pairs, "Negative_Review string, Positive_Review string")
    got = [r[0] or [] for r in df.select(words_of(review_text())).collect()]
    assert got == [words_by_rule(n, p) for n, p in pairs]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(DAY_CHARS, max_size=12).map("".join)), min_size=1, max_size=30))
def test_days_since_review_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.first_digit_run("t")).collect()]
    assert got == [first_digits_by_rule(t) for t in texts]

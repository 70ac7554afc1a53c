"""Judge URLs by rules and wildcards, all matched at once by a bit-parallel automaton.

Every glob becomes a run of bits in a few 64-bit words, one bit for each of its
characters. A step of the Shift-And automaton moves all globs of all URLs of a batch
one character on, with a shift, an "and" with the character's mask, and an "or" for
the places where ``*`` waits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands between host and path; URLs that hold it are matched with a replacement character.
_BORDER = "\0"


class WildcardAutomaton:
    """Finds the first of some globs that matches a whole string. ``*`` is any text, ``?`` one character."""

    def __init__(self, globs: Sequence[str]):
        self.alphabet = np.unique([ord(c) for glob in globs for c in glob if c not in "*?"]).astype(np.uint32)
        bits = sum(len(glob.replace("*", "")) + 1 for glob in globs)
        words = bits // 64 + 1
        self.masks = np.zeros((len(self.alphabet) + 1, words), np.uint64)
        self.start, self.loop = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
        self.ends = []
        bit = 0
        for glob in globs:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
            for c in glob:
                if c == "*":
                    self.loop[bit // 64] |= np.uint64(1 << bit % 64)
                    continue
                bit += 1
                kinds = slice(None) if c == "?" else int(np.searchsorted(self.alphabet, ord(c))) + 1
                self.masks[kinds, bit // 64] |= np.uint64(1 << bit % 64)
            self.ends.append((bit // 64, np.uint64(1 << bit % 64)))
            bit += 1

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the number of the first glob that matches it, or -1."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        kinds = np.zeros(len(codes), np.int64)
        if len(self.alphabet):
            at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
            kinds = np.where(self.alphabet[at] == codes, at + 1, 0)
        lengths = np.array([len(text) for text in texts], np.int64)
        firsts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        states = np.tile(self.start, (len(texts), 1))
        longer = len(texts)
        for place in range(int(lengths.max(initial=0))):
            while lengths[order[longer - 1]] <= place:
                longer -= 1
            rows = order[:longer]
            old = states[rows]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            states[rows] = (moved & self.masks[kinds[firsts[rows] + place]]) | (old & self.loop)
        found = np.full(len(texts), -1, np.int32)
        for number in range(len(self.ends) - 1, -1, -1):
            word, bit = self.ends[number]
            found[(states[:, word] & bit) != 0] = number
        return found


@dataclass(frozen=True)
class UrlRules:
    """``rules`` are ``(verdict, "host/path")`` pairs; ``blocked`` are globs for all other URLs.

    A rule fits its host and the host's subdomains when the path begins with the rule's
    path. The longest rule wins, equal lengths go by text. A URL without a rule is blocked
    if a glob matches its ``host/path``, and allowed otherwise.
    """

    rules: tuple[tuple[str, str], ...] = ()
    blocked: tuple[str, ...] = ("*casino*", "*-pills*", "*viagra*", "*porn*", "*betting*")


EXAMPLE_RULES = UrlRules(
    (
        ("allow", "org/"),
        ("block", "example.org/es/"),
        ("block", "example.org/en/1"),
        ("allow", "com/fr/"),
        ("block", "com/de/"),
    )
)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, with A to Z in lower case; empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """The path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: UrlRules) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``; further columns are ignored.

    Returns ``page_id, host, path, rule, verdict, glob``: the rule that decided, or null and,
    for a URL blocked by a wildcard, that glob. A null URL and one without ``://`` have an
    empty host and path and are allowed. Repeated rows are judged alike.
    """
    ordered = sorted(rules.rules, key=lambda rule: (-len(rule[1]), rule[1]))
    globs = []
    for _, rule in ordered:
        host, _, path = rule.partition("/")
        globs.append(f"*.{host}{_BORDER}/{path}*")
    # A wildcard may span the border, where its slash stands for border and slash.
    globs += [glob.replace("/", f"{_BORDER}/", 1) if "/" in glob else glob for glob in rules.blocked]
    automaton = WildcardAutomaton(globs)

    @F.pandas_udf("int")
    def matching(host: pd.Series, path: pd.Series) -> pd.Series:
        clean = lambda texts: [text.replace(_BORDER, "�") for text in texts]
        return pd.Series(automaton.first_match([f".{h}{_BORDER}{p}" for h, p in zip(clean(host), clean(path))]))

    verdicts = [verdict for verdict, _ in ordered] + ["block"] * len(rules.blocked)
    names = [rule for _, rule in ordered] + [None] * len(rules.blocked)
    blocked = [None] * len(ordered) + list(rules.blocked)
    pick = lambda values: F.get(F.array(*(F.lit(value).cast("string") for value in values)), F.col("match"))
    return (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("match", matching("host", "path"))
        .select(
            "page_id", "host", "path", pick(names).alias("rule"), F.coalesce(pick(verdicts), F.lit("allow")).alias("verdict"), pick(blocked).alias("glob")
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), EXAMPLE_RULES)

"""Find stretches of text that repeat the same words over and over.

A run of period ``q`` shows as a pair of places ``q`` words apart with a long common
continuation, which neither the next word nor the word to their left extends. The intervals
of the sorted suffixes that share a beginning form a tree. Walking it from the leaves up,
each interval gathers its places in text order, each known by the word to its left. Where
two intervals join, places from both with different left words are a maximal pair. Such a pair
is a run as it stands if it lies close enough for its continuation.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelens.llm.words import multipliers, slices


def _sorted_suffixes(words: np.ndarray, least: int) -> np.ndarray:
    """Places whose next ``least`` words occur elsewhere too, ordered by all words from there on."""
    size = len(words) - least + 1
    keys = sum((words[k : k + size].astype(np.uint64) * factor for k, factor in enumerate(multipliers(least, 13))), np.zeros(size, np.uint64))
    keys.sort()
    if (np.diff(keys) != 0).all():
        return np.zeros(0, np.int64)
    padded = np.append(words, np.full(least, -1))
    beginnings = [padded[k : k + len(words)] for k in range(least)]
    order = np.lexsort(beginnings[::-1])
    first = np.append(True, np.any([np.diff(column[order]) != 0 for column in beginnings], axis=0))
    # Suffixes that are not told apart yet have equal ranks. The empty one comes first.
    rank = np.full(len(words) + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(words)), 0))
    shared = ~(first & np.append(first[1:], True))
    found = open_ = order[shared]
    known = least
    while len(open_):
        following = rank[open_ + known]
        place = np.lexsort((following, rank[open_]))
        open_, following, old = open_[place], following[place], rank[open_][place]
        group = np.append(True, np.diff(old) != 0)
        first = group | np.append(True, np.diff(following) != 0)
        at = np.arange(len(open_))
        rank[open_] = old + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        open_ = open_[~(first & np.append(first[1:], True))]
        known *= 2
    return found[np.argsort(rank[found])]


def _common_words(words: list[int], suffixes: list[int], least: int) -> list[int]:
    """How many words each suffix shares with the one before it in the order.

    One place further on a suffix shares at most one word less. That holds while ``least`` are
    left, as places that share fewer are not in the order.
    """
    before = dict(zip(suffixes[1:], suffixes))
    shared, length, last = {}, 0, -1
    for place in sorted(suffixes):
        length = length - 1 if place == last + 1 and length > least else 0
        other, last = before.get(place), place
        if other is None:
            length = 0
            continue
        most = len(words) - max(place, other)
        while length < most and words[place + length] == words[other + length]:
            length += 1
        shared[place] = length
    return [shared.get(place, 0) for place in suffixes]


def find_runs(words: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in some words, given as whole numbers.

    A run has at least ``least_length`` words and ``least_exponent`` periods, two or more.
    """
    factor = least_exponent - 1
    least = min(max(least_length - period, factor * period) for period in range(1, max(least_length, 1) + 1))
    if len(words) < least + 1:
        return []
    suffixes = _sorted_suffixes(words, least).tolist()
    if not suffixes:
        return []
    words = words.tolist()
    runs: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        """Merge two lists of places that share exactly ``depth`` words, and note the runs between them.

        With its smallest period a run starts at two neighbouring places of the merged list.
        """
        if len(one) < len(other):
            one, other = other, one
        for place in other:
            at = bisect(one, place)
            for low, high in ((one[at - 1], place) if at else (0, 0), (place, one[at]) if at < len(one) else (0, 0)):
                period = high - low
                if 0 < factor * period <= depth and depth + period >= least_length and (not low or words[low - 1] != words[high - 1]):
                    end = high + depth
                    runs[low, end] = min(period, runs.get((low, end), period))
        if 8 * len(other) < len(one):
            for place in other:
                insort(one, place)
            return one
        return sorted(one + other)

    open_: list[tuple[int, list[int]]] = []  # intervals around the current suffix, the deepest last
    places = [suffixes[0]]
    for depth, place in zip([*_common_words(words, suffixes, least)[1:], 0], [*suffixes[1:], -1]):
        while open_ and open_[-1][0] >= depth:
            own, siblings = open_.pop()
            places = join(siblings, places, own)
        if depth >= least:
            open_.append((depth, places))
        places = [place]
    return sorted((low, end - low, period) for (low, end), period in runs.items())


def periodic_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """Runs of words in every row of ``docs(doc_id, text)``, and the text without their repeats.

    Returns ``doc_id``, ``runs(start, length, period)`` by start and then period, counted in words,
    and ``collapsed``: the words joined by single spaces, of each run only the first period. Words
    are separated by spaces and the control characters 9 to 13, and compared exactly. A null text
    counts as empty and has no runs. Repeated rows give equal rows.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, collapsed = [], []
                for text in part.column("text").to_pylist():
                    words = (text or "").encode().split()
                    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
                    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least_length, least_exponent)
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period : start + length] = False
                        words = [words[place] for place in np.flatnonzero(kept)]
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    collapsed.append(b" ".join(words).decode())
                columns = [part.column("doc_id"), pa.array(found, _RUNS), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(look, schema)


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

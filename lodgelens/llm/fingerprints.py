"""Document fingerprints by I-Match, with random lexicons of several sizes.

Terms count by their inverse document frequency: very common ones say little about a
text, and one-off ones are often errors. Near copies count as one text there, or else a
text that was copied often would lose all of its terms. The terms inside the band form the
widest lexicon; each further size keeps a random quarter of the one before, drawn several
times. A text's distinct terms within a lexicon are hashed together, whatever their order.

A single changed term changes the hash of every lexicon that holds it. Wide lexicons therefore
agree for copies only, and narrow ones also for edited texts. Long texts need narrower lexicons
than short ones, so texts are compared in the size that shows the most agreement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.slots import slot_counts, slot_of
from lodgelens.llm.storage import small_side, written
from lodgelens.llm.words import Words, mix, multipliers, slices

#: One lexicon's hash; zero stands for a text without terms in it, or with too many.
_HASH = np.dtype(">u2")
#: Sizes of lexicons: the whole band, a quarter of it, and so on.
_SIZES = 8
#: A lexicon that holds more terms of a text is too wide for it, and narrower ones count instead.
_MOST_TERMS = 8
#: Near copies agree in one of so many keys, each made of the least hashes of a few random orders.
_COPY_KEYS, _KEY_HASHES = 8, 2
#: Words in a row that are compared to find near copies.
_PASSAGE_WORDS = 3
#: One text, in the whole numbers that weigh copies.
_WHOLE = 1 << 16


def _distinct_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term hashes of each text, sorted, in one array, and the first term of each text."""
    own = [np.unique(words.hashes[start:end]) for start, end in zip(words.bounds, words.bounds[1:])]
    firsts = np.cumsum([0, *map(len, own)])
    return (np.concatenate(own) if own else np.zeros(0, np.uint64)), firsts


@dataclass(frozen=True)
class Lexicon:
    """Which hashed terms lie in the frequency band, and how many random lexicons to draw of each size."""

    in_band: np.ndarray
    subsets: int

    def fingerprints(self, texts: list[str]) -> list[bytes]:
        """One fingerprint per text: a hash for each lexicon, widest first.

        A text with no term in the band is fingerprinted by all its terms.
        """
        terms, firsts = _distinct_terms(Words(pa.array(texts, pa.large_string())))
        owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
        kept = self.in_band[slot_of(terms)]
        without = np.bincount(owner[kept], minlength=len(texts)) == 0
        kept |= without[owner]
        terms, owner = terms[kept], owner[kept]
        hashes = np.zeros((len(texts), _SIZES, self.subsets), _HASH)
        for subset, factor in enumerate(multipliers(self.subsets, 3)):
            places, holders = mix(terms * factor), owner
            for size in range(_SIZES):
                starts = np.flatnonzero(np.diff(holders, prepend=-1))
                if not len(starts):
                    break
                together = mix(np.add.reduceat(mix(places), starts)) >> np.uint64(48)
                narrow = np.diff(starts, append=len(holders)) <= (_MOST_TERMS if size < _SIZES - 1 else len(holders))
                hashes[holders[starts[narrow]], size, subset] = np.maximum(together[narrow], np.uint64(1))
                inside = places < np.uint64(1 << 62 - 2 * size)
                places, holders = places[inside], holders[inside]
        return [row.tobytes() for row in hashes]


def likeness(one: bytes, other: bytes) -> float:
    """Share of lexicons in which two fingerprints agree, from 0 to 1, in the size where it is greatest.

    Only lexicons that hold terms of either text count, and only sizes with enough of these.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(some, _HASH).reshape(_SIZES, -1) for some in (one, other))
    held = (a != 0) | (b != 0)
    counted, same = held.sum(axis=1), (held & (a == b)).sum(axis=1)
    enough = 4 * counted >= a.shape[1]
    return float((same[enough] / counted[enough]).max())


def _digits(column: str) -> Column:
    return F.lower(F.hex(column)).alias(column)


def _copy_keys(words: Words) -> list[np.ndarray | None]:
    """Keys of each text, of which near copies share some and other texts none; null without words."""
    counts = np.diff(words.bounds)
    ends = np.repeat(words.bounds[1:], counts)
    passages = np.zeros(len(words.hashes), np.uint64)
    for ahead, factor in enumerate(multipliers(_PASSAGE_WORDS, 4)):  # the last passages of a text are shorter
        inside = np.flatnonzero(np.arange(len(ends)) + ahead < ends)
        passages[inside] += words.hashes[inside + ahead] * factor
    passages = mix(passages)
    starts = words.bounds[:-1][counts > 0]
    keys = np.zeros((len(starts), _COPY_KEYS), np.uint64)
    for number, factor in enumerate(multipliers(_COPY_KEYS * _KEY_HASHES, 5) if len(starts) else ()):
        key = number // _KEY_HASHES
        keys[:, key] = mix(keys[:, key] + np.minimum.reduceat(passages * factor, starts) + np.uint64(number))
    found = iter(keys.view(np.int64))
    return [next(found) if count else None for count in counts]


def _copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs(text)`` that have near copies: ``text, surplus``.

    The surplus is what a row has to weigh less, in parts of ``_WHOLE``, for its group to weigh one text.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                keys = pa.array(_copy_keys(Words(piece.column("text"))), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([piece.column("content"), keys], ["content", "keys"])

    texts = docs.select("text", F.xxhash64("text").alias("content"))
    keys = written(texts.mapInArrow(describe, "content long, keys array<long>"), "copy-keys").select("content", F.explode("keys").alias("key"))
    shared = written(keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-keys")
    groups = keys.join(small_side(shared), "key", "left").groupBy("content").agg(F.max("texts").alias("texts"))
    groups = small_side(written(groups.where("texts > 1"), "copied-texts"))
    surplus = F.round(_WHOLE * (1 - 1 / F.col("texts"))).cast("long")
    return texts.join(groups, "content").select("text", surplus.alias("surplus"))


def band_lexicon(docs: DataFrame, least: int = 2, most_share: float = 0.02, subsets: int = 24) -> Lexicon:
    """Count in how many texts of ``docs(text)`` each term occurs and choose the band.

    Terms stay that occur in at least ``least`` texts and at most in a share of ``most_share``.
    For this share, a group of near copies counts as one text.
    """
    frequencies = slot_counts(docs, lambda words: _distinct_terms(words)[0])
    copies = _copies(docs)
    apart = frequencies - slot_counts(copies, _distinct_terms, "surplus") / _WHOLE
    texts = docs.count() - (copies.agg(F.sum("surplus")).first()[0] or 0) / _WHOLE
    return Lexicon((frequencies >= least) & (apart <= max(least, most_share * texts)), subsets)


def fingerprinted(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fingerprint every row of ``docs(doc_id, text)``: ``doc_id, fingerprint`` in hexadecimal. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                texts = [text or "" for text in piece.column("text").to_pylist()]
                prints = pa.array(shared.value.fingerprints(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), prints], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, fingerprint binary")
    return found.select("doc_id", _digits("fingerprint"))


def edited(text: str, following: str) -> str:
    """Replace the last third of a text by as much of the beginning of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(ids: list, texts: list[str], following: list[str], lexicon: Lexicon) -> list[list]:
    """Result columns for texts of which each has a following text."""
    changed = [edited(text, after) for text, after in zip(texts, following)]
    own, others, after = (lexicon.fingerprints(some) for some in (texts, changed, following))
    return [
        ids,
        [len(text) for text in texts],
        [hashlib.sha256(text.encode()).digest() for text in changed],
        own,
        others,
        [likeness(one, other) for one, other in zip(own, others)],
        [likeness(one, other) for one, other in zip(own, after)],
    ]


def edit_robustness(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compare every row's fingerprint with that of its edited text and of the next document.

    Documents of ``docs(doc_id, text)`` follow each other by descending ``doc_id``, the first
    after the last. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null counts as the empty text; two empty texts are alike.
    Repeated ids follow each other by text.

    The texts are sorted once over the cluster. Each task compares its own neighbours and
    passes on its first and last text, which are paired afterwards.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    results = f"doc_id {kind}, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]

    def rows(ids: pa.Array, columns: list[list]) -> list[pa.Array]:
        return [ids, *(pa.array(column, kind) for column, kind in zip(columns[1:], types))]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id = last_text = None
        for batch in batches:
            for piece in slices(batch, "text"):
                ids = piece.column("doc_id")
                texts = [text or "" for text in piece.column("text").to_pylist()]
                if last_text is None:
                    yield edge(ids[:1], texts[0], False)
                else:
                    ids, texts = pa.concat_arrays([last_id, ids]), [last_text, *texts]
                last_id, last_text = ids[-1:], texts[-1]
                if len(texts) > 1:
                    columns = rows(ids[:-1], _compared([], texts[:-1], texts[1:], shared.value))
                    none = pa.nulls(len(texts) - 1)
                    yield pa.RecordBatch.from_arrays([*columns, none.cast(pa.string()), none.cast(pa.bool_())], names)
        if last_text is not None:
            yield edge(last_id, last_text, True)

    def edge(ids: pa.Array, text: str, is_last: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, *(pa.nulls(1, kind) for kind in types), pa.array([text]), pa.array([is_last])], names)

    def edges_compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column("text").to_pylist(), batch.column("following").to_pylist()
            yield pa.RecordBatch.from_arrays(rows(batch.column("doc_id"), _compared([], texts, following, shared.value)), _COLUMNS)

    names = [*_COLUMNS, "text", "is_last"]
    ordered = docs.select("doc_id", "text").repartitionByRange(F.desc("doc_id"))
    ordered = ordered.sortWithinPartitions(F.desc("doc_id"), F.asc("text"))
    compared = written(ordered.mapInArrow(neighbours, f"{results}, text string, is_last boolean"), "neighbours")
    # Two rows for each task of the sort: a task's last text goes before the next task's first.
    edges = compared.where("is_last is not null")
    order = Window.orderBy(F.desc("doc_id"), F.asc("text"), F.asc("is_last"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("text").over(order), F.first("text").over(whole))
    edges = edges.select("doc_id", "text", "is_last", following.alias("following")).where("is_last").drop("is_last")
    rows_compared = compared.where("is_last is null").select(_COLUMNS).unionByName(edges.mapInArrow(edges_compared, results))
    return rows_compared.select([_digits(name) if name.endswith(("sha256", "fingerprint")) else name for name in _COLUMNS])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited and neighbouring texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return edit_robustness(docs, band_lexicon(docs))

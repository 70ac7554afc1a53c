"""Near-duplicate documents: a Jaccard join on word n-grams, partitioned vertically.

Every n-gram gets a place in one global order, rare ones first. The order is cut
into fragments, and each document's n-grams into one segment per fragment. The
overlap of a candidate pair is counted in each fragment separately and summed.

Candidates come from the front of the order: two sets with similarity ``t`` share
one of the first ``n - ceil(t * n) + 1`` n-grams of each. Copies of one set count
once from there on. Documents that share a front n-gram are first compared with one
leader of their group only, and then with two others from other components. This joins
large groups of near copies without listing their pairs; pairs that are still in
different components afterwards are compared one by one. So every link between different texts is honoured in the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.components import components
from lodgelens.llm.slots import slot_counts, slot_of
from lodgelens.llm.storage import small_side, written
from lodgelens.llm.words import Words, mix, multipliers, slices

#: Longs in the coarse parity bitmap that bounds the overlap of two sets from above.
_COARSE_LONGS = 8
#: Reorders the documents of a group and so gives it two other leaders.
_LEADER_MASK = 0x2A5_5A3C_96B1
#: A pair that shares several of its documents' first n-grams in question is listed for the first only.
_HEAD_GRAMS = 16
#: Counting slots: the more, the larger the corpus in which rare n-grams can be told from shared ones.
_SLOT_BITS = 24
#: Lowest bits of an n-gram's key that the search for candidates does without.
_SPARED_BITS = 15


@dataclass(frozen=True)
class GlobalOrder:
    """Frequency class of every hash slot, and the places where the order is cut."""

    levels: np.ndarray
    cuts: np.ndarray

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Place n-gram hashes in the order: frequency class first, then the hash."""
        level = self.levels[slot_of(grams, _SLOT_BITS)]
        return ((level.astype(np.uint64) << np.uint64(57)) | (mix(grams) >> np.uint64(7))).astype(np.int64)


def _grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of some texts and the first n-gram of each text.

    A text with fewer words than ``size`` has one n-gram, its whole sequence.
    """
    hashes, bounds = words.hashes, words.bounds
    factors = multipliers(size, 2)
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j in range(size if len(total) else 0):
        total += hashes[j : len(hashes) - size + 1 + j] * factors[j]
    counts = np.diff(bounds)
    keep = np.zeros(len(hashes), bool)
    keep[: len(total)] = True
    for back in range(1, size):  # the last words of a text start no n-gram
        ends = bounds[1:][counts >= back] - back
        keep[ends] = False
    grams = np.zeros(len(hashes), np.uint64)
    grams[: len(total)] = total
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        start, end = bounds[i], bounds[i + 1]
        grams[start] = (hashes[start:end] * factors[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
        keep[start] = True
    firsts = np.concatenate([[0], np.cumsum(keep)])[bounds]
    return mix(grams[keep]), firsts


def _levels(counts: np.ndarray) -> np.ndarray:
    """Frequency classes of some counts: 0 for none, then two for each doubling."""
    return np.where(counts > 0, np.minimum(63, 1 + np.floor(2 * np.log2(np.maximum(counts, 1)))), 0).astype(np.uint8)


def _global_order(texts: DataFrame, size: int, fragments: int) -> GlobalOrder:
    """Count all n-grams of the corpus in hashed slots and derive the order from the counts.

    A shared slot only makes an n-gram look more frequent, which moves it in the order;
    results don't depend on it.
    """
    levels = slot_counts(texts, lambda words: _grams(words, size)[0], bits=_SLOT_BITS, summary=_levels)
    slots = np.bincount(levels, minlength=64)
    mass = np.cumsum(np.where(np.arange(64) > 0, slots * 2.0 ** (np.arange(64) / 2), 0.0))  # n-grams up to each class
    mass /= max(1.0, mass[-1])
    cuts = []
    for share in np.arange(1, fragments) / fragments:
        level = min(63, int(np.searchsorted(mass, share)))
        below = mass[level - 1] if level else 0.0
        inside = (share - below) / max(mass[level] - below, 1e-12)
        cuts.append((level << 57) + int(min(inside, 0.999999) * (1 << 57)))
    return GlobalOrder(levels, np.array(cuts, np.int64))


def _document_sets(piece: pa.RecordBatch, order: GlobalOrder, size: int) -> Iterator[np.ndarray]:
    """The ordered set of n-gram keys of each row."""
    grams, firsts = _grams(Words(piece.column("text")), size)
    keys = order.keys(grams)
    for start, end in zip(firsts, firsts[1:]):
        yield np.unique(keys[start:end])


def _parity(own: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap that tells for each residue class whether it holds an odd number of keys."""
    counts = np.bincount(own & (64 * longs - 1), minlength=64 * longs)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _described_sets(texts: DataFrame, order: Broadcast, size: int, percent: int) -> DataFrame:
    """One row per document: its node in the graph of links and the size of its set.

    A task gives copies of one set the same node. The first of them also has the set's
    parity bitmaps and its front n-grams.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_node = TaskContext.get().partitionId() << 33
        seen: dict[bytes, int] = {}
        for batch in batches:
            for piece in slices(batch, "text"):
                nodes, sizes, coarse, fine, fronts = [], [], [], [], []
                for own in _document_sets(piece, order.value, size):
                    n = len(own)
                    digest = hashlib.blake2b(own, digest_size=16).digest()
                    new = n > 0 and digest not in seen
                    nodes.append(seen.setdefault(digest, first_node + len(seen)))
                    sizes.append(n)
                    coarse.append(_parity(own, _COARSE_LONGS) if new else None)
                    fine.append(_parity(own, max(_COARSE_LONGS, 1 << (n // 32).bit_length())) if new else None)
                    fronts.append(own[: n - -(-percent * n // 100) + 1] >> _SPARED_BITS if new else None)
                lists = [pa.array(values, pa.list_(pa.int64())) for values in (coarse, fine, fronts)]
                columns = [piece.column("doc_id"), piece.column("content"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *lists], ["doc_id", "content", "node", "n", "coarse", "fine", "front"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        describe, f"doc_id {kind}, content long, node long, n long, coarse array<long>, fine array<long>, front array<long>"
    )


def _reachable(differing: Column, percent: int) -> Column:
    """Whether sets of sizes ``x.n`` and ``y.n`` with at least so many differing n-grams can be similar."""
    both = F.col("x.n") + F.col("y.n")
    return (100 + percent) * (both - differing) >= 2 * percent * both


def _may_link(percent: int) -> Column:
    """A quick test of two sets ``x`` and ``y`` that refuses no similar pair."""
    differing = sum((F.bit_count(F.col("x.coarse")[i].bitwiseXOR(F.col("y.coarse")[i])) for i in range(_COARSE_LONGS)), F.lit(0))
    return (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & _reachable(differing, percent)


def _with_sets(pairs: DataFrame, sets: DataFrame, bits: str) -> DataFrame:
    """Add the sizes and one kind of bitmap of both sets of the pairs ``a, b``, as ``x`` and ``y``."""
    described = sets.select("node", F.struct("n", bits).alias("set"))
    return pairs.join(described.select(F.col("node").alias("a"), F.col("set").alias("x")), "a").join(
        described.select(F.col("node").alias("b"), F.col("set").alias("y")), "b"
    )


def _used_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of the pairs ``a, b``, so that no others move."""
    nodes = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    return sets.join(small_side(nodes), "node")


def _coarse_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Refuse most dissimilar pairs ``a, b`` by small bitmaps, so that few pairs carry larger ones."""
    pairs = written(pairs, "candidates")
    return _with_sets(pairs, _used_sets(pairs, sets), "coarse").where(_may_link(percent)).select("a", "b")


def _likely_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Refuse more of the pairs ``a, b`` by bitmaps that grow with the sets, and add their sizes.

    The longer of two bitmaps is folded to the length of the shorter one.
    """
    xor = lambda one, other: one.bitwiseXOR(other)
    half = lambda bits, start: F.slice(bits, start, F.floor(F.size(bits) / 2).cast("int"))
    folded = lambda bits: F.zip_with(half(bits, F.lit(1)), half(bits, F.floor(F.size(bits) / 2).cast("int") + 1), xor)
    x, y = F.col("x.fine"), F.col("y.fine")
    x, y = F.when(F.size(x) > F.size(y), folded(x)).otherwise(x), F.when(F.size(y) > F.size(x), folded(y)).otherwise(y)
    differing = F.aggregate(F.zip_with(x, y, xor), F.lit(0), lambda total, bits: total + F.bit_count(bits))
    pairs = written(pairs, "candidates")
    likely = _with_sets(pairs, _used_sets(pairs, sets), "fine").where(_reachable(differing, percent))
    return likely.select("a", "b", F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"))


def _links(texts: DataFrame, pairs: DataFrame, sets: DataFrame, order: Broadcast, size: int, percent: int) -> DataFrame:
    """Keep the pairs ``a, b`` of nodes whose sets are similar, by overlaps summed over fragments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                nodes, fragments, segments = [], [], []
                for node, own in zip(piece.column("node").to_pylist(), _document_sets(piece, order.value, size)):
                    ends = [0, *np.searchsorted(own, order.value.cuts), len(own)]
                    for fragment, (start, end) in enumerate(zip(ends, ends[1:])):
                        if end > start:
                            nodes.append(node)
                            fragments.append(fragment)
                            segments.append(own[start:end])
                columns = [pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(segments, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "fragment", "segment"])

    def segments(side: str) -> DataFrame:
        used = sets.join(pairs.select(F.col(side).alias("node")).distinct(), "node")
        used = written(used.select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"), "node"), "compared")
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
        chosen = texts.join(small_side(used), same).select("node", "text")
        return chosen.mapInArrow(cut, "node long, fragment int, segment array<long>").withColumnRenamed("node", side)

    shared = F.size(F.array_intersect("segment", "other"))
    # A row that was delivered twice gives its segments twice, hence the maximum.
    parts = [F.coalesce(F.max(F.when(F.col("fragment") == i, shared)), F.lit(0)) for i in range(len(order.value.cuts) + 1)]
    overlap = (
        segments("b")
        .join(small_side(pairs), "b")
        .join(segments("a").withColumnRenamed("segment", "other"), ["a", "fragment"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(sum(parts[1:], parts[0]).alias("shared"))
    )
    return overlap.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, fragments: int = 4) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent``.

    Returns ``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``;
    further columns are ignored. ``component_id`` is the least ``doc_id`` that links reach.
    Case counts only beyond the letters A to Z. A text of fewer words has one n-gram, all
    of it. Null, empty and blank texts have none and stay alone. Repeated rows group together.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    order = spark.sparkContext.broadcast(_global_order(texts, size, fragments))
    described = written(_described_sets(texts, order, size, percent), "sets")
    sets = described.where("front is not null")

    fronts = sets.select(F.explode("front").alias("gram"), "node")
    leaders = fronts.groupBy("gram").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    members = written(fronts.join(leaders, "gram"), "members")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = written(_likely_links(pairs, sets, percent), "pairs")
        return written(_links(texts, pairs, sets, order, size, percent), "similar")

    stars = members.select(F.col("leader").alias("a"), F.col("node").alias("b"))
    links = similar(_coarse_links(stars.where("a <> b").distinct(), sets, percent))

    def apart(members: DataFrame) -> DataFrame:
        """Members of the n-grams whose documents still lie in several components."""
        roots = small_side(written(components(links), "roots").withColumnRenamed("node", "of"))
        placed = members.join(roots, F.col("node") == F.col("of"), "left")
        placed = placed.select("gram", "node", F.coalesce("root", "node").alias("root"))
        several = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return written(placed.join(several.select("gram"), "gram"), "apart")

    # Two documents have been compared, as one of them was the leader. The others get two more
    # leaders, least and greatest in another order of the nodes. Only a pair from different
    # components can still join any.
    rest = apart(members.where("nodes > 2").select("gram", "node"))
    mask = F.lit(_LEADER_MASK)
    masked = F.col("node").bitwiseXOR(mask)
    leaders = rest.groupBy("gram").agg(
        F.min(masked).alias("low"), F.min_by("root", masked).alias("low_root"),
        F.max(masked).alias("high"), F.max_by("root", masked).alias("high_root"),
    )
    led = rest.join(leaders, "gram")
    led_by = lambda end: led.where(F.col(f"{end}_root") != F.col("root")).select(
        F.col(end).bitwiseXOR(mask).alias("a"), F.col("node").alias("b")
    )
    stars = led_by("low").unionByName(led_by("high")).distinct()
    links = links.unionByName(similar(_coarse_links(stars, sets, percent)))
    rest = apart(rest.select("gram", "node"))

    heads = rest.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("gram")), 1, _HEAD_GRAMS).alias("head"))
    described_nodes = written(heads.join(sets.select("node", "n", "coarse"), "node"), "described-nodes")
    rest = written(rest.join(described_nodes, "node"), "described-members")
    pairs = rest.alias("x").join(
        rest.alias("y"),
        (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.root") != F.col("y.root"))
        & _may_link(percent)
        & (F.coalesce(F.array_min(F.array_intersect("x.head", "y.head")), F.col("x.gram")) >= F.col("x.gram")),
    )
    links = links.unionByName(similar(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()))
    roots = written(components(links), "roots").withColumnRenamed("node", "of")

    placed = described.where("n > 0").join(roots, F.col("node") == F.col("of"), "left")
    placed = written(placed.select("doc_id", "n", F.coalesce("root", "node").alias("root")), "placed-documents")
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = placed.join(least, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = described.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five words, similarity 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

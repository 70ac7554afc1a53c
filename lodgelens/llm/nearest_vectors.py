"""Approximate nearest neighbours in a tree of hierarchical k-means clusters.

The tree is fitted on a bounded sample; every vector is then placed in a leaf. A query
walks the tree best bin first: a priority queue holds the open branches, and the branch
with the most promising centre is opened next. How many leaves a query visits is widened
until queries with known neighbours find them at the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.storage import written

#: Vectors, or queries, that are compared in one go.
_BLOCK = 4096
_ROUNDING = 1e-9


@dataclass
class ClusterTree:
    """Centres of all nodes; ``children`` of a leaf are empty, ``leaves`` numbers the leaves."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaves: np.ndarray

    def leaf_order(self, query: np.ndarray, most: int, ids: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves that a best-bin-first walk reaches.

        With the number of ``ids`` in each leaf it goes on until they hold ``least`` of them together.
        """
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < most or held < least):
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not len(below):
                found.append(int(self.leaves[node]))
                held += int(ids[found[-1]]) if ids is not None else 0
                continue
            for near, child in zip((self.centres[below] @ query).tolist(), below.tolist()):
                heapq.heappush(queue, (-near, child))
        return found

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node it goes to the closest centre."""
        leaves = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not len(below):
                leaves[rows] = self.leaves[node]
            elif len(rows):
                side = _closest(vectors[rows], self.centres[below])
                todo += [(int(child), rows[side == i]) for i, child in enumerate(below)]
        return leaves


def _closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_size: int = 64, rounds: int = 8, seed: int = 5) -> ClusterTree:
    """Split the sample by k-means, and each cluster again, until clusters hold ``leaf_size`` vectors.

    Clusters of equal vectors can't be split and stay whole.
    """
    random = np.random.default_rng(seed)
    centres, children, leaves = [sample.mean(axis=0)], [np.zeros(0, np.int64)], [-1]
    todo, count = [(0, sample)], 0
    while todo:
        node, own = todo.pop()
        means = np.unique(own[random.permutation(len(own))[: 4 * branches]], axis=0)
        if len(own) > leaf_size and len(means) > 1:
            means = means[random.permutation(len(means))[:branches]]
            for _ in range(rounds):
                side = _closest(own, means)
                means = np.array([own[side == i].mean(axis=0) for i in np.unique(side)])
            side = _closest(own, means)
            parts = [(mean, own[side == i]) for i, mean in enumerate(means) if (side == i).any()]
            if len(parts) > 1:
                children[node] = np.arange(len(centres), len(centres) + len(parts))
                for mean, part in parts:
                    todo.append((len(centres), part))
                    centres.append(mean)
                    children.append(np.zeros(0, np.int64))
                    leaves.append(-1)
                continue
        leaves[node], count = count, count + 1
    return ClusterTree(np.array(centres), children, np.array(leaves))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _nearest(ids: np.ndarray, queries: np.ndarray, other_ids: np.ndarray, others: np.ndarray, most: int) -> tuple:
    """For each query the positions of its ``most`` best vectors among ``others``, with exact scores.

    A matrix product finds the candidates. Its last digits depend on its blocking, so scores
    are computed again row by row before equal ones are ordered by id. An id that has several
    vectors counts once, by its best score.
    """
    rows, places, scores = [], [], []
    order = np.argsort(other_ids, kind="stable")
    other_ids, others = other_ids[order], others[order]
    firsts_of_ids = np.flatnonzero(np.diff(other_ids, prepend=other_ids[:1] - 1))
    for start in range(0, len(queries), 256):
        block = queries[start : start + 256]
        product = block @ others.T
        product[ids[start : start + 256, None] == other_ids[None, :]] = -np.inf
        best = np.maximum.reduceat(product, firsts_of_ids, axis=1) if len(firsts_of_ids) < len(other_ids) else product
        most_here = min(most, best.shape[1])
        limit = -np.partition(-best, most_here - 1, axis=1)[:, most_here - 1]
        limit -= _ROUNDING * np.maximum(1, np.abs(np.where(np.isfinite(limit), limit, 0)))
        row, place = np.nonzero((product >= limit[:, None]) & np.isfinite(product))
        score = (block[row] * others[place]).sum(axis=1)
        ranked = np.lexsort((other_ids[place], -score, row))
        row, place, score = row[ranked], place[ranked], score[ranked]
        pairs = row * len(other_ids) + np.searchsorted(other_ids, other_ids[place])
        once = np.sort(np.unique(pairs, return_index=True)[1])
        row, place, score = row[once], place[once], score[once]
        firsts = np.searchsorted(row, np.arange(len(block)))
        kept = np.arange(len(row)) - firsts[row] < most
        rows.append(row[kept] + start)
        places.append(order[place[kept]])
        scores.append(score[kept])
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(rows, np.int64), join(places, np.int64), join(scores, np.float64)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of ``found(query_id, vec_id, score)`` per query; an id counts once, by its best score."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("query_id", "rank", "vec_id", "score")


_FOUND = "query_id long, vec_id long, score double"


def _leaves_to_visit(placed: DataFrame, tree: Broadcast, calibrators: int, most: int, recall: float) -> int:
    """Widen the number of visited leaves until sample queries find their true neighbours."""
    chosen = placed.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(calibrators).select("vec_id", "vector").toArrow()
    ids, queries = chosen.column("vec_id").to_numpy(), _matrix(chosen.column("vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("vec_id").to_numpy()
            row, place, score = _nearest(ids, queries, others, _matrix(batch.column("vector")), most)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(others[place]), pa.array(score), batch.column("leaf").take(pa.array(place))],
                ["query", "vec_id", "score", "leaf"],
            )

    found = placed.select("vec_id", "vector", "leaf").mapInArrow(search, "query long, vec_id long, score double, leaf int")
    found = found.groupBy("query", "vec_id").agg(F.max("score").alias("score"), F.max_by("leaf", "score").alias("leaf"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).toArrow()
    orders = [{leaf: place for place, leaf in enumerate(tree.value.leaf_order(query, 1 << 30))} for query in queries]
    visits = sorted(orders[row][leaf] + 1 for row, leaf in zip(true.column("query").to_pylist(), true.column("leaf").to_pylist()))
    return visits[min(len(visits) - 1, int(np.ceil(recall * len(visits))))] if visits else 1


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, most: int = 20, recall: float = 0.97, sample_rows: int = 20_000, calibrators: int = 200
) -> DataFrame:
    """For each of ``queries(vec_id, embedding)`` find the ``most`` largest inner products in ``vectors``.

    Returns ``query_id, rank, vec_id, score``, best first, equal scores by smaller ``vec_id``.
    A query is never its own neighbour. ``sample_rows`` bounds the vectors that the tree is
    fitted on, ``calibrators`` the queries that set the number of visited leaves so that the
    given share of true neighbours is found. Vectors that are null, zero, hold null or
    non-finite components, or differ in length from the most frequent one take no part. An id
    that occurs with several vectors counts once, by its best score. Further columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(usable).distinct()
    vectors, queries = clean(vectors), clean(queries)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("vector") == lengths.length) for df in (vectors, queries))

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    tree = spark.sparkContext.broadcast(fit_tree(_matrix(sample.column("vector"))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.value.leaf_of(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], ["vec_id", "vector", "leaf"])

    placed = written(vectors.mapInArrow(place, "vec_id long, vector array<double>, leaf int"), "placed-vectors")
    visited = _leaves_to_visit(placed, tree, calibrators, most, recall)

    # Ids that occur in several leaves may be met twice, so these don't count towards a full list.
    once = placed.groupBy("vec_id").agg(F.min("leaf").alias("leaf"), F.max("leaf").alias("last")).where("leaf = last")
    ids = np.zeros(len(tree.value.centres), np.int64)
    for row in once.groupBy("leaf").count().collect():  # one row per leaf of the tree
        ids[row["leaf"]] = row["count"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.value.leaf_order(query, visited, ids, most + 1) for query in _matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["vec_id", "vector", "leaves"])

    walked = written(queries.mapInArrow(walk, "vec_id long, vector array<double>, leaves array<int>"), "walked-queries")
    asked = walked.select("vec_id", "vector", F.explode("leaves").alias("leaf"))

    # A leaf may hold any share of the vectors or queries. Both sides are cut into blocks, and
    # every block of vectors meets every block of queries once.
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias(name))
    sizes = blocks(placed, "vector_blocks").join(blocks(asked, "query_blocks"), "leaf")
    part = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).cast("int")
    spread = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    # One row per leaf of the tree.
    left = placed.join(F.broadcast(sizes), "leaf").withColumn("v", part("vector_blocks")).withColumn("q", spread("query_blocks"))
    right = asked.join(F.broadcast(sizes), "leaf").withColumn("q", part("query_blocks")).withColumn("v", spread("vector_blocks"))

    def compare(others: pa.Table, own: pa.Table) -> pa.Table:
        ids, other_ids = own.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
        if not len(ids) or not len(other_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        row, place, score = _nearest(ids, _matrix(own.column("vector")), other_ids, _matrix(others.column("vector")), most)
        return pa.table({"query_id": ids[row], "vec_id": other_ids[place], "score": score})

    keys, columns = ["leaf", "v", "q"], ["leaf", "v", "q", "vec_id", "vector"]
    found = left.select(columns).groupBy(keys).cogroup(right.select(columns).groupBy(keys)).applyInArrow(compare, _FOUND)
    return _ranked(found, most)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

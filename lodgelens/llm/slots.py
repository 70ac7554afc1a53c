"""Counts over a whole corpus in a fixed number of hashed slots."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelens.llm.storage import small_batches
from lodgelens.llm.words import Words, slices

SLOT_BITS = 22
_BLOCKS = 1024


def slot_of(hashes: np.ndarray, bits: int = SLOT_BITS) -> np.ndarray:
    """The slot that counts a hash, of ``2 ** bits`` ones."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def slot_counts(
    texts: DataFrame,
    hashes: Callable[[Words], np.ndarray | tuple],
    weight: str | None = None,
    bits: int = SLOT_BITS,
    summary: Callable[[np.ndarray], np.ndarray] = lambda counts: counts,
) -> np.ndarray:
    """Count the hashes that ``hashes`` finds in the column ``text``, over all rows.

    With a column of whole numbers as ``weight``, a hash counts as much as its text weighs, and
    ``hashes`` also returns the first hash of each text.

    Each task sums its own texts; the sums are added block by block as they stream in.
    Memory and the result are ``2 ** bits`` counts, whatever the corpus holds. Hashes that share
    a slot are counted together. ``summary`` turns the final counts of a block into smaller
    values before they reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64 if weight else np.int32)
        for batch in batches:
            for piece in slices(batch, "text"):
                own = hashes(Words(piece.column("text")))
                if weight:
                    own, firsts = own
                    weights = np.repeat(piece.column(weight).to_numpy(), np.diff(firsts))
                    found, places = np.unique(slot_of(own, bits), return_inverse=True)
                    times = np.bincount(places, weights, len(found))
                else:
                    found, times = np.unique(slot_of(own, bits), return_counts=True)
                counts[found] += times.astype(counts.dtype)
        if counts.any():
            yield _blocks(range(_BLOCKS), (part.astype(np.int64) for part in counts.reshape(_BLOCKS, -1)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + _counts(counts.as_py())
        if sums:
            yield _blocks(sums, map(summary, sums.values()))

    schema = "block int, counts binary"
    with small_batches(texts.sparkSession):
        rows = texts.select("text", *([weight] if weight else [])).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    nothing = summary(np.zeros((1 << bits) // _BLOCKS, np.int64))
    total = np.tile(nothing, (_BLOCKS, 1))
    for row in rows:
        total[row.block] = _counts(row.counts, nothing.dtype)
    return total.ravel()


def _blocks(numbers, counts) -> pa.RecordBatch:
    data = [zlib.compress(part.tobytes(), 1) for part in counts]
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(data, pa.binary())], ["block", "counts"])


def _counts(data: bytes, kind: type | np.dtype = np.int64) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)

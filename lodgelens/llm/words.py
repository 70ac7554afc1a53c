"""Words of whole texts as 64-bit hashes, computed on Arrow's flat text buffers.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashing works on all words of a batch at once: the k-th byte of every word is
gathered together, so cost follows the bytes of text and no Python string is made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Longer words are rare (links, encoded data) and are hashed one by one.
_LONG_WORD = 64
#: Bytes of text handled at once; a longer text is handled alone.
_SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(count: int, seed: int) -> np.ndarray:
    """Odd pseudo-random 64-bit factors that are equal in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE_FACTORS = multipliers(_LONG_WORD, 1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_LETTER = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


class Words:
    """The words of some texts: ``hashes`` in order, text ``i`` owning ``bounds[i]:bounds[i + 1]``.

    The letters A to Z count in lower case. With ``plain``, punctuation separates words too,
    and accented capitals of Western European languages count as their small letters.
    """

    def __init__(self, texts: pa.Array, plain: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0]) if len(texts) else 0
        self.offsets = offsets - offsets[0]
        flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
        self.data = _LOWER[flat]
        if plain:  # in UTF-8 these capitals are byte 195 and then 128 to 158
            capital = (self.data[:-1] == 195) & (self.data[1:] >= 128) & (self.data[1:] < 159)
            self.data[1:][capital] += 32
        inside = ~(_NO_LETTER if plain else _SPACE)[self.data]
        edge = np.zeros(size + 1, bool)
        edge[self.offsets] = True
        after_gap = np.ones(size, bool)
        after_gap[1:] = ~inside[:-1]
        before_gap = np.ones(size, bool)
        before_gap[:-1] = ~inside[1:]
        self.starts = np.flatnonzero(inside & (after_gap | edge[:-1]))
        self.lengths = np.flatnonzero(inside & (before_gap | edge[1:])) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = self.prefix_hashes(None)

    def prefix_hashes(self, length: int | None) -> np.ndarray:
        """Hash the first ``length`` bytes of every word, or whole words for ``None``."""
        lengths = self.lengths if length is None else np.minimum(self.lengths, length)
        total = lengths.astype(np.uint64)
        rest = np.arange(len(lengths))
        for k in range(min(_LONG_WORD, int(lengths.max(initial=0)))):
            rest = rest[lengths[rest] > k]
            total[rest] += (self.data[self.starts[rest] + k].astype(np.uint64) + np.uint64(1)) * _BYTE_FACTORS[k]
        for i in np.flatnonzero(lengths > _LONG_WORD):
            word = self.data[self.starts[i] : self.starts[i] + lengths[i]].tobytes()
            total[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(total)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds a bounded amount of text, or a single row.

    Memory that the pieces no longer need goes back to the system, as workers live long.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()

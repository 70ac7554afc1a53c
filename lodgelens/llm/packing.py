"""Pack token sequences into training windows by the sum-of-squares rule.

Open windows are counted by the gap they have left. A piece goes where the squared counts
add up to least afterwards, so no gap becomes much more common than others and later pieces
find one that fits. Long pieces come first, and a new window opens only where none fits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.storage import written
from lodgelens.llm.words import slices

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that one task packs, on average. Windows left open at the end waste little beside them.
_PACKED_TOGETHER = 20_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each length, which lies between 1 and ``capacity``."""
    open_ = np.zeros(capacity + 1, np.int64)  # windows by gap
    windows: list[list[int]] = [[] for _ in open_]
    window, offset = np.zeros((2, len(lengths)), np.int64)
    opened = 0
    for place in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[place])
        left = np.flatnonzero(open_[length:])  # gaps after placing, of the windows that fit
        if len(left):
            # Moving a window from one gap to another changes the sum of squares by twice this, plus two.
            change = np.where(left > 0, open_[left], 0) - open_[left + length]
            gap = int(left[np.argmin(change)])
            open_[gap + length] -= 1
            window[place] = windows[gap + length].pop()
        else:
            gap = capacity - length
            window[place] = opened
            opened += 1
        offset[place] = capacity - length - gap
        if gap:
            open_[gap] += 1
            windows[gap].append(int(window[place]))
    return window, offset


def token_pieces(docs: DataFrame, vocabulary: str, end: int, capacity: int = 1024, special: dict[str, int] | None = None) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text)``, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: the piece's number, the tokens before it, its
    size, and its tokens as little-endian unsigned 32-bit integers. ``vocabulary`` is the path of
    a file of ranked byte sequences that every executor can read, ``special`` names strings with
    tokens of their own, and ``end`` closes each document. Only the first piece of a long document
    is shorter than ``capacity``. A null or empty text is its end token alone. Repeated rows give
    equal pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(vocabulary, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        encoding = tiktoken.Encoding("ranked", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special or {})
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end) for text in part.column("text").to_pylist()]
                sizes = np.array([len(own) for own in ids], np.int64)
                pieces = (sizes + capacity - 1) // capacity
                owner = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = sizes[owner] - capacity * (pieces[owner] - 1 - piece)
                starts = np.maximum(ends - capacity, 0)
                data = [ids[own][start:stop].astype("<u4").tobytes() for own, start, stop in zip(owner, starts, ends)]
                columns = [part.column("doc_id").take(pa.array(owner)), *map(pa.array, (piece.astype(np.int32), starts, ends - starts))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Put every row of ``pieces(length, ...)`` into a window of ``capacity``.

    Adds ``sequence_id`` and ``offset`` to all columns. Offsets of a window follow each other without
    gaps. Rows are dealt evenly to tasks whatever they hold, so equal rows never pile up, and each
    task packs its own windows. Which rows share a window may change from run to run.
    """
    dealt = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = -(-dealt.count() // _PACKED_TOGETHER) or 1
    dealt = dealt.withColumn("_row", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        window, offset = sum_of_squares(group.column("length").to_numpy(), capacity)
        window += group.column("_row")[0].as_py() << 32
        return group.drop_columns("_row").append_column("sequence_id", pa.array(window)).append_column("offset", pa.array(offset))

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema]
    return dealt.groupBy("_row").applyInArrow(pack, ", ".join([*kinds, "sequence_id long", "offset long"]))


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 1024 tokens, each piece with a checksum of its tokens.

    Tokens come from the 50,000-token byte vocabulary of ``TOKENIZER_DIR``, and token 2 closes a document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, vocabulary, end=2, special={"<|endoftext|>": 50256})
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

"""Byte-pair encoding and decoding, with the merges of many words done together.

A task splits its texts into words, and encodes each new word once. The symbols of all
new words lie in one flat array. In each round a binary search over the sorted pair keys
gives the rank of every neighbouring pair, and each word merges its lowest-ranked pair.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lodgelens.llm.words import slices

_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_NO_RANK = np.int64(1 << 40)
#: Words whose tokens a task remembers; beyond that it starts afresh.
_REMEMBERED = 150_000


def _byte_letters() -> list[str]:
    """The printable letter that vocabulary files write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    moved = {byte: chr(256 + place) for place, byte in enumerate(others)}
    return [moved.get(byte, chr(byte)) for byte in range(256)]


class BytePairCodec:
    """Encodes with a byte-level vocabulary file of the tokenizers library, and decodes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        letters = _byte_letters()
        values = {letter: byte for byte, letter in enumerate(letters)}
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.splitter = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.texts = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, number in vocabulary.items():
            self.texts[number] = bytes(values[letter] for letter in token)
        for token, number in self.added.items():
            self.texts[number] = token.encode()
        self.bytes = np.array([vocabulary[letter] for letter in letters], np.int64)
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in content["model"]["merges"]]
        keys = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in merges], np.int64)
        merged = np.array([vocabulary[left + right] for left, right in merges], np.int64)
        # The last place stands for pairs that never merge.
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_RANK)
        self.merged = np.append(merged[order], -1)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.tokens = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and the number of tokens of each word."""
        data = [word.encode() for word in words]
        symbols = self.bytes[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(data)), [len(word) for word in data])
        done_symbols, done_owners = [], []
        while len(symbols):
            places = np.searchsorted(self.keys, symbols[:-1] << 32 | symbols[1:])
            found = (self.keys[places] == symbols[:-1] << 32 | symbols[1:]) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(found, self.ranks[places], _NO_RANK), _NO_RANK)
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(firsts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, firsts), lengths)
            open_ = lowest < _NO_RANK
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_owners.append(owner[~open_])
            merge = open_ & (ranks == lowest)
            # In a run of overlapping equal pairs, as in "aaa", every second one merges.
            chosen = np.flatnonzero(merge)
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            inside = np.arange(len(chosen)) - np.repeat(run, np.diff(run, append=len(chosen)))
            chosen = chosen[inside % 2 == 0]
            symbols = symbols.copy()
            symbols[chosen] = self.merged[places[chosen]]
            open_[chosen + 1] = False
            symbols, owner = symbols[open_], owner[open_]
        if not done_symbols:
            return symbols, np.zeros(len(data), np.int64)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(data))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token numbers of each text. Added tokens are found wherever their string stands."""
        if len(self.numbers) > _REMEMBERED:
            self.forget()
        pieces, marks = [], []
        for text in texts:
            found, start = [], 0
            own = []
            for match in self.splitter.finditer(text) if self.splitter else ():
                found += _WORD.findall(text, start, match.start())
                own.append((len(found), self.added[match[0]]))
                start = match.end()
            found += _WORD.findall(text, start)
            pieces.append(found)
            marks.append(own)
        known = self.numbers
        new = list({word: None for found in pieces for word in found if word not in known})
        if new:
            tokens, lengths = self.encode_words(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.tokens = np.concatenate([self.tokens, tokens])
        result = []
        for found, own in zip(pieces, marks):
            words = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
            starts, lengths = self.ends[words], self.ends[words + 1] - self.ends[words]
            ends = np.cumsum(lengths)
            tokens = self.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]
            if own:
                at = np.concatenate([[0], ends])[[place for place, _ in own]]
                tokens = np.insert(tokens, at, [number for _, number in own])
            result.append(tokens)
        return result

    def decode(self, tokens: np.ndarray) -> str:
        """The text of some tokens; bytes that are no valid UTF-8 become replacement characters."""
        texts = self.texts
        return b"".join([texts[token] for token in tokens.tolist()]).decode("utf-8", "replace")


def encoded_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_tokens, tokens, exact``; ``exact`` tells whether the tokens decode to the
    very text. ``vocabulary`` is the path of a byte-level vocabulary file that every executor can
    read. A null text counts as empty and has no tokens. Repeated rows give equal rows.
    """
    result = lambda tokens, decoded, text: (len(tokens), tokens.astype(np.int32), decoded == text)
    return _coded(docs, vocabulary, "n_tokens long, tokens array<int>, exact boolean", result)


def _digests(tokens: np.ndarray, decoded: str, text: str) -> tuple[int, str, str]:
    ids = hashlib.sha256(tokens.astype("<u4").tobytes()).hexdigest()
    return len(tokens), ids, hashlib.sha256(decoded.encode()).hexdigest()


def encoded_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like ``encoded_documents``, with a token count and SHA-256 digests in place of the contents.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, the ids as little-endian 32-bit integers.
    """
    return _coded(docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _coded(docs: DataFrame, vocabulary: str, columns: str, result) -> DataFrame:
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(vocabulary)
        for batch in batches:
            for piece in slices(batch, "text"):
                texts = [text or "" for text in piece.column("text").to_pylist()]
                rows = zip(*(result(own, codec.decode(own), text) for own, text in zip(codec.encode(texts), texts)))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, rows)], names)

    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]
    return docs.select("doc_id", "text").mapInArrow(code, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents under the 50,000-token byte vocabulary of ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoded_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

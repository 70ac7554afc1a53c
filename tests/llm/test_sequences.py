"""Packing, whitening and repeated words against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgelens.llm import packing, periodic_runs, whitening

TEXTS = [None, "", " \n", "one", "É 日本 <|endoftext|>x", "a" * 4000, "no no no no no no NO", "to be " * 700, " ".join(map(str, range(3000)))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS * 3)] + [(None, "no id", None, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, length string, runs string").repartition(4)


def test_windows_hold_all_tokens_without_gaps(docs):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 2, 256, {"<|endoftext|>": 50256})
    found = packing.packed(pieces, 256).toPandas()
    for i, text in enumerate(TEXTS * 3):
        own = found[found["doc_id"] == i].sort_values("piece")
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert (own["length"].iloc[1:] == 256).all()
    windows = found.sort_values("offset").groupby("sequence_id")["length"]
    assert windows.sum().max() <= 256
    found = found.sort_values(["sequence_id", "offset"])
    assert (found["offset"] == found.groupby("sequence_id")["length"].cumsum() - found["length"]).all()


def test_sum_of_squares_wastes_little():
    lengths = np.random.default_rng(2).integers(1, 700, 20_000)
    window, offset = packing.sum_of_squares(lengths, 1024)
    assert window.max() + 1 < 1.005 * lengths.sum() / 1024
    assert (offset + lengths).max() <= 1024
    order = np.lexsort((offset, window))
    ends = (offset + lengths)[order]
    assert all(offset[order][1:] == np.where(np.diff(window[order]) == 0, ends[:-1], 0))


def _runs_by_trying_all_periods(words: list[int]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_match_a_search_of_all_periods():
    random = np.random.default_rng(1)
    for trial in range(1500):
        words = random.integers(0, random.integers(1, 5), random.integers(0, 70))
        if trial % 2 and len(words):
            start, place = random.integers(len(words)), np.arange(len(words))
            repeated = np.minimum(start + (place - start) % random.integers(1, 9), len(words) - 1)
            words = np.where(place < start, words, words[repeated])
        assert periodic_runs.find_runs(words) == _runs_by_trying_all_periods(words.tolist())


def test_repeats_are_collapsed_and_odd_texts_have_no_runs(docs):
    found = {row.doc_id: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert [(tuple(run), found[6].collapsed) for run in found[6].runs] == [((0, 6, 1), "no NO")]
    assert [(tuple(run), found[7].collapsed) for run in found[7].runs] == [((0, 1400, 2), "to be")]
    assert all(not found[i].runs for i in (0, 1, 2, 3, 4, 5, 8, None))
    assert [found[i].collapsed for i in (0, 1, 2, 3)] == ["", "", "", "one"]


def test_whitened_vectors_match_the_full_decomposition(spark):
    random = np.random.default_rng(4)
    vectors = np.floor(random.standard_normal((900, 12)) * np.linspace(90, 20, 12)).astype(int) + 1_000_000
    vectors[:300] = vectors[0]  # a third of the rows are copies
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate(vectors)]
    odd = [(-1, None, None), (-2, [None] * 12, None), (-3, [], None), (-4, [1, 2], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, component string").repartition(5)
    found = whitening.whitened_vectors(table, 5).toPandas()
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 900)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((white * expected).sum(axis=0))
    assert len(found) == 4500 and np.abs(white * signs - expected).max() < 1e-9
    assert found["identity_error"].max() < 1e-9
    first = found.drop_duplicates("component").sort_values("component")
    assert np.allclose(first["explained"], values[::-1][:5] / values.sum(), rtol=1e-9)
    exact = (np.square(900 * vectors.astype(object) - vectors.sum(axis=0))).sum(axis=1)
    assert found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact.tolist()


def test_vectors_without_spread_give_no_components(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whitened_vectors(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).count() == 0
    line = whitening.whitened_vectors(spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], schema)).toPandas()
    assert set(line["component"]) == {1} and line["explained"].min() > 0.999999
    assert whitening.whitened_vectors(spark.createDataFrame([], schema)).count() == 0


def test_empty_tables_have_no_sequences(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.token_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 2)
    assert packing.packed(pieces).count() == periodic_runs.periodic_runs(none).count() == 0

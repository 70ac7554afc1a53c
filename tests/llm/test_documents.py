"""Document operators against brute force and worked-out rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgelens.llm import byte_pair, fingerprints, mixing, near_duplicates, shards, toxicity

COLUMNS = "doc_id long, text string, source string, component_id string"
WORDS = [f"word{i}" for i in range(400)]


def _text(seed: int, length: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, length).tolist()


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows, with a column that clashes with a result's."""
    texts: list[str | None] = [None, "", " \n ", "two words", "Two  Words", "É two words", "x" * 3000]
    for group in range(6):
        base = _text(group, 60 + 40 * group)
        texts += [" ".join(base)] * 3
        for copy in range(6):
            changed = list(base)
            changed[7 * copy % len(base)] = f"new{group}{copy}"
            texts.append("\n".join(changed))
        texts.append(" ".join(base[:40] + _text(100 + group, 60)))
    texts.append(" ".join(_text(77, 30_000)))
    rows = [(i, text, [None, "a", "b"][i % 3], "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-2]], COLUMNS).repartition(3)


def _shingles(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words)


def test_near_duplicates_match_brute_force(docs):
    sets = {row.doc_id: _shingles(row.text) for row in docs.collect()}
    root = {i: i for i in sets}
    for one, other in combinations(sorted(sets), 2):
        a, b = sets[one], sets[other]
        if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[one] != root[other]:
            low, high = sorted((root[one], root[other]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_mix_meets_targets_within_the_repeats(docs):
    plan = mixing.mixing_plan(docs).toPandas()
    assert len(plan) == docs.count() and (plan["taken"] <= 3 * plan["size"]).all()
    assert plan.drop_duplicates("target")["target"].sum() == pytest.approx(plan["size"].sum())
    for target, own in plan.groupby("target"):
        assert abs(own["taken"].sum() - target) <= own["size"].max() / 2
    again = mixing.mixing_plan(docs.repartition(5)).toPandas()
    order = ["doc_id", "copies"]
    assert again.sort_values(order)[order].values.tolist() == plan.sort_values(order)[order].values.tolist()


def test_mix_holds_each_document_as_often_as_planned(spark, docs):
    """Also documents without an id, with a shared id, and repeated rows."""
    odd = [(None if i % 2 else 7, " ".join(_text(300 + i // 2 * 2, 20 + i)), "c", None) for i in range(40)]
    odd = docs.unionByName(spark.createDataFrame(odd + odd[:9] * 5, COLUMNS))
    plan = mixing.mixing_plan(odd).toPandas()
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    of_id = mixed.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    planned = plan.groupby("doc_id", dropna=False)["copies"].sum()
    assert of_id.sort_index().to_dict().items() >= {k: v for k, v in planned.items() if v and k == k}.items()
    assert mixed.count() == plan["copies"].sum()
    assert mixed.where("doc_id is null").count() == plan[plan["doc_id"].isna()]["copies"].sum()
    assert (plan["taken"] <= 3 * plan["size"]).all() and len(plan) == odd.count()


def test_shards_are_even_and_keep_equal_texts_together(docs):
    found = shards.balanced_shards(docs.where("length(text) < 5000 or text is null"), 4).toPandas()
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    assert all(zlib.crc32(texts[i]) == crc for i, crc in zip(found["doc_id"], found["text_crc32"]))
    assert all(size == len(texts[i]) + 16 for i, size in zip(found["doc_id"], found["size"]))
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    loads = found.groupby("shard")["size"].sum()
    assert len(loads) == 4 and loads.max() < 1.3 * loads.mean()


def test_longest_first_takes_the_least_loaded_shard():
    assert shards.longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_tokens_match_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["it's 'll''re", "a  b\t\n c \x1c\x85", "<|endoftext|>x<|endoftext|>", "naïve 日本 🙂 ½12", "aaaaaaa", "  ", ""]
    codec = byte_pair.BytePairCodec(path)
    for text, tokens in zip(odd, codec.encode(odd)):
        assert tokens.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(tokens) == text
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in byte_pair.encoded_digests(docs, path).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    assert all(row.exact for row in byte_pair.encoded_documents(docs, path).collect())


def test_fingerprints_tell_edits_from_other_texts(docs):
    docs = docs.dropDuplicates(["doc_id"])
    found = fingerprints.edit_robustness(docs, fingerprints.band_lexicon(docs, most_share=0.5)).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    prints = {}
    for row in found:
        text = texts[row.doc_id]
        changed = fingerprints.edited(text, texts[following[row.doc_id]])
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
    assert len(found) == len(texts)
    assert np.mean([row.near_edited for row in found]) > 0.3


def test_fingerprints_of_a_text_with_many_near_copies_survive_edits(spark):
    random = np.random.default_rng(8)
    words = [f"term{i}" for i in range(6000)]
    base, rows = random.choice(words, 80).tolist(), []
    for i in range(600):
        text = list(base) if i % 3 == 0 else random.choice(words, 80).tolist()
        text[i % 80] = f"new{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(60)
    found = fingerprints.edit_robustness(docs, fingerprints.band_lexicon(docs)).collect()
    copies, others = ([row.near_edited for row in found if (row.doc_id % 3 == 0) == copied] for copied in (True, False))
    assert np.mean(copies) > 0.3 and np.mean(others) > 0.3
    prints = [bytes.fromhex(row.fingerprint) for row in found if row.doc_id % 3 == 0]
    assert np.mean([fingerprints.likeness(prints[0], other) for other in prints[1:]]) > 0.8


def test_toxic_texts_are_found_in_held_out_rows(spark):
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        words = random.choice(WORDS, 40).tolist()
        if toxic := i % 5 == 0:
            words[random.integers(40)] = ["idiot,", "Scum", "blorgen", "blorgig"][i // 5 % 4]
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(600, None, 0), (601, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(table, table.select("doc_id", "toxic")).collect()}
    held_out = [(found[i].predicted, toxic) for i, _, toxic in rows[:600] if found[i].held_out]
    assert np.mean([guess == toxic for guess, toxic in held_out]) > 0.95
    assert found[600].predicted == found[601].predicted == 0
    few = toxicity.toxicity_scores(table, table.select("doc_id", "toxic"), sample=90).collect()
    found = {row.doc_id: row.predicted for row in few if row.held_out}  # as many clean as toxic texts to learn from
    unlisted = [found[i] for i, text, toxic in rows[:600] if i in found and toxic and "blorg" in text]
    assert len(unlisted) > 5 and np.mean(unlisted) > 0.9
    assert np.mean([found[i] for i, _, toxic in rows[:600] if i in found and not toxic]) < 0.05
    unlabelled = toxicity.toxicity_scores(table, table.select("doc_id", "toxic").limit(0))
    assert unlabelled.where("predicted = 1").count() >= 50


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], COLUMNS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        near_duplicates.near_duplicate_groups(none),
        mixing.mixing_plan(none),
        shards.balanced_shards(none),
        byte_pair.encoded_documents(none, path),
        fingerprints.edit_robustness(none, fingerprints.band_lexicon(none)),
        toxicity.toxicity_scores(none, labels),
    ):
        assert result.count() == 0

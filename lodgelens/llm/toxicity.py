"""Toxicity scores by weak supervision.

Many weak voters look at every text: lists of abusive words, patterns of words that follow
each other, and word lists mined from labelled texts. None is reliable alone. A generative
model of the votes estimates how often each voter fires on toxic and on clean texts, and
which voters go together, and so turns votes into probable labels. A linear classifier is
trained on these and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.storage import small_side, written
from lodgelens.llm.words import Words, mix, slices

#: Each list is one voter.
ABUSIVE_WORDS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb imbecile fool fools dimwit brainless",
    "contempt": "loser losers pathetic worthless clown clowns useless failure coward nobody",
    "disgust": "scum trash disgusting filth filthy vermin garbage pig pigs repulsive vile",
    "profanity": "damn bastard bastards crap shit bullshit ass asshole bitch fuck fucking fucked",
}
#: A voter that fires when one of these pairs of words stands in the text.
ABUSIVE_PAIRS = "shut up|kill yourself|hate you|screw you|drop dead|go die|you people|hang yourself"
#: Bytes of word beginnings that are mined besides whole words, for languages that inflect.
_BEGINNINGS = (5, 6, 8)
_MINED_WORDS, _MINED_BEGINNINGS, _ADDRESSED = "mined words", "mined beginnings", "addressed"
VOTERS = (*ABUSIVE_WORDS, "pairs", _ADDRESSED, _MINED_WORDS, _MINED_BEGINNINGS)
#: How often people's labels are taken to be right.
_LABEL_ACCURACY = 0.998


def _terms(words: Words) -> list[np.ndarray]:
    """For each word its hash and the hashes of its beginnings; zero where the word is no longer than that."""
    terms = [words.hashes]
    for length in _BEGINNINGS:
        own = mix(words.prefix_hashes(length) + np.uint64(length))
        terms.append(np.where(words.lengths > length, own, np.uint64(0)))
    return terms


def _hashes(text: str) -> np.ndarray:
    return Words(pa.array([text], pa.large_string()), plain=True).hashes


class _Lookup:
    """Finds given 64-bit hashes in long arrays; a small table answers for most others."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.likely = np.zeros(1 << 16, bool)
        self.likely[(hashes >> np.uint64(48)).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where hashes occur in ``values``, and which."""
        at = np.flatnonzero(self.likely[(values >> np.uint64(48)).astype(np.int64)])
        if not len(self.hashes) or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.hashes, values[at]), len(self.hashes) - 1)
        same = self.hashes[place] == values[at]
        return at[same], self.order[place[same]]


def mined_terms(labelled: DataFrame, most: int = 400, least_evidence: float = 25.0) -> list[tuple[int, bool]]:
    """Terms of ``labelled(text, toxic)`` that a toxic text holds more than twice as often as a clean one.

    Returns at most ``most`` pairs of a term's hash and whether it is a whole word, those with the
    greatest likelihood ratio. Ratios under ``least_evidence`` don't count at any size of the table.
    Toxic texts in which a term has the same neighbours count once: copies of one toxic text would
    otherwise make all of its words suspicious.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = Words(piece.column("text"), plain=True)
                found = _terms(words)
                for start in range(len(piece)):
                    own = slice(words.bounds[start], words.bounds[start + 1])
                    for kind, hashes in enumerate(found):
                        distinct = np.unique(hashes[own]).astype(np.int64)
                        toxic = pa.array(np.full(len(distinct), piece.column("toxic")[start].as_py()), pa.int32())
                        whole = pa.array(np.full(len(distinct), kind == 0))
                        yield pa.RecordBatch.from_arrays([pa.array(distinct), whole, toxic], ["term", "whole", "toxic"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not totals.toxic or totals.toxic == totals["all"]:
        return []
    counts = labelled.mapInArrow(terms, "term long, whole boolean, toxic int").where("term <> 0").groupBy("term", "whole")
    counts = counts.agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n")).where("a > 2")
    share = totals.toxic / totals["all"]
    a, n = F.col("a"), F.col("n")

    def ratio(a: Column, n: Column) -> Column:
        part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
        rest, others = totals["all"] - n, totals.toxic - a
        own = part(a, n * share) + part(n - a, n * (1 - share))
        return 2 * (own + part(others, rest * share) + part(rest - others, rest * (1 - share)))

    more_common = a * (totals["all"] - totals.toxic) > 2 * (n - a) * totals.toxic
    strong = counts.where(more_common).withColumn("ratio", ratio(a, n)).where(F.col("ratio") >= least_evidence)
    strong = written(strong.orderBy(F.desc("ratio"), "term").limit(10 * most), "strong-terms")
    lookup = _Lookup(np.array([row.term for row in strong.select("term").collect()], np.int64).astype(np.uint64))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = Words(piece.column("text"), plain=True)
                around = mix(np.roll(words.hashes, 1)) + np.roll(words.hashes, -1)
                for hashes in _terms(words):
                    at, _ = lookup.find(hashes)
                    columns = [pa.array(values[at].astype(np.int64)) for values in (hashes, around)]
                    yield pa.RecordBatch.from_arrays(columns, ["term", "around"])

    seen = labelled.where("toxic = 1").select("text").mapInArrow(contexts, "term long, around long")
    seen = seen.groupBy("term").agg(F.count_distinct("around").alias("contexts"))
    apart = F.least("a", "contexts")
    strong = strong.join(seen, "term").withColumn("ratio", ratio(apart, n - a + apart)).where(apart > 2)
    strong = strong.where(F.col("ratio") >= least_evidence).orderBy(F.desc("ratio"), "term").limit(most)
    return [(row.term, row.whole) for row in strong.collect()]


def evidence(docs: DataFrame, mined: list[tuple[int, bool]], kept: tuple[str, ...] = ()) -> DataFrame:
    """Let all voters look at every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the columns ``kept``, and ``votes, signs``: the votes as bits in the order of ``VOTERS``, and the
    numbers of the voters that fired and, after them, of the mined terms that occur.
    """
    lists = [_hashes(words) for words in ABUSIVE_WORDS.values()]
    voter_of = np.repeat(np.arange(len(lists)), [len(words) for words in lists])
    abusive = _Lookup(np.concatenate(lists))
    pairs = np.array([_hashes(pair) for pair in ABUSIVE_PAIRS.split("|")])
    pair_sums = _Lookup(mix(pairs[:, 0]) + pairs[:, 1])
    you = _hashes("you")[0]
    mined_hashes = np.array([term for term, _ in mined], np.int64).astype(np.uint64)
    mined_lookup = _Lookup(mined_hashes)
    mined_voter = np.array([VOTERS.index(_MINED_WORDS if whole else _MINED_BEGINNINGS) for _, whole in mined], np.int64)

    def signs_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and the signs found there."""
        at, which = abusive.find(words.hashes)
        found = [(at, voter_of[which])]
        behind = [np.maximum(at - step, 0) for step in (1, 2, 3)]
        addressed = at[np.any([words.hashes[place] == you for place in behind], axis=0)] if len(at) else at
        found.append((addressed, np.full(len(addressed), VOTERS.index(_ADDRESSED))))
        at, _ = pair_sums.find(mix(words.hashes[:-1]) + words.hashes[1:])
        found.append((at, np.full(len(at), VOTERS.index("pairs"))))
        for hashes in _terms(words) if mined else ():
            at, which = mined_lookup.find(hashes)
            found += [(at, which + len(VOTERS)), (at, mined_voter[which])]
        return np.concatenate([at for at, _ in found]), np.concatenate([sign for _, sign in found])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = Words(piece.column("text"), plain=True)
                at, sign = signs_of(words)
                owner = np.searchsorted(words.bounds, at, side="right") - 1
                width = len(VOTERS) + len(mined)
                owner, sign = np.divmod(np.unique(owner * width + sign), width)
                fired = sign < len(VOTERS)
                votes = np.bincount(owner[fired], 2.0 ** sign[fired], len(piece)).astype(np.int32)
                offsets = np.searchsorted(owner, np.arange(len(piece) + 1)).astype(np.int32)
                signs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(sign, pa.int32()))
                columns = [*(piece.column(name) for name in names), pa.array(votes), signs]
                yield pa.RecordBatch.from_arrays(columns, [*names, "votes", "signs"])

    names = ("doc_id", *kept)
    kinds = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(*names, "text").mapInArrow(vote, f"{kinds}, votes int, signs array<int>")


@dataclass
class LabelModel:
    """How votes come about: a share of toxic texts, and groups of correlated voters.

    ``tables[g][y]`` gives the chance of every vote pattern of group ``g`` on clean (0) and
    toxic (1) texts. Voters of different groups are independent given the label.
    """

    share: float
    groups: list[list[int]]
    tables: list[np.ndarray]

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The chance that a text is toxic, from its votes and its label: 1, 0, or -1 for none."""
        odds = np.full(len(votes), np.log(self.share / (1 - self.share)))
        for group, table in zip(self.groups, self.tables):
            pattern = _pattern(votes, group)
            odds += np.log(table[1][pattern]) - np.log(table[0][pattern])
        odds += np.where(labels < 0, 0, (2 * labels - 1) * np.log(_LABEL_ACCURACY / (1 - _LABEL_ACCURACY)))
        return 1 / (1 + np.exp(-odds))


def _pattern(votes: np.ndarray, group: list[int]) -> np.ndarray:
    return sum(((votes >> voter & 1) << place for place, voter in enumerate(group)), np.zeros(len(votes), np.int64))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 40) -> LabelModel:
    """Estimate the label model by expectation maximisation from counted vote patterns.

    Voters start out independent. As long as two groups of at most three voters in all depend on
    each other within one label, the two that do most are joined and the model is fitted again.
    """
    guess = np.where(votes > 0, 0.9, 0.02)
    toxic = np.where(labels >= 0, labels, guess).astype(float)
    unlabelled = bool((labels < 0).all())
    groups = [[voter] for voter in range(len(VOTERS))]

    def tables(groups: list[list[int]], toxic: np.ndarray) -> list[np.ndarray]:
        result = []
        for group in groups:
            seen = [np.bincount(_pattern(votes, group), counts * part, 1 << len(group)) + 0.5 for part in (1 - toxic, toxic)]
            result.append(np.array([one / one.sum() for one in seen]))
        return result

    def dependence(one: list[int], other: list[int]) -> float:
        """Mutual information of two groups given the label."""
        total = 0.0
        for weight, joint in zip((1 - toxic, toxic), tables([one + other], toxic)[0]):
            joint = joint.reshape(1 << len(other), 1 << len(one))
            apart = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0, keepdims=True)
            total += (counts * weight).sum() / counts.sum() * (joint * np.log(joint / apart)).sum()
        return total

    while True:
        for _ in range(rounds):
            share = np.clip((counts * toxic).sum() / counts.sum(), 1e-4, 0.5)
            model = LabelModel(float(share), groups, tables(groups, toxic))
            toxic = model.posterior(votes, labels)
            if unlabelled:  # nothing else says which of the two kinds of text is the toxic one
                toxic = (toxic + guess) / 2
        near = [(dependence(a, b), a, b) for i, a in enumerate(groups) for b in groups[:i] if len(a) + len(b) <= 3]
        strength, one, other = max(near, default=(0.0, [], []))
        if strength < 0.003:
            return model
        groups = [group for group in groups if group not in (one, other)] + [one + other]


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = 4000, kept: tuple[str, ...] = ()) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` for toxicity.

    Returns ``doc_id``, the columns ``kept``, and ``held_out, score, predicted``. A fifth of the ids, chosen by checksum, is
    held out: their rows of ``labels(doc_id, toxic)`` are never used. Terms are mined from, and
    the classifier is trained on, at most ``sample`` toxic, clean and unlabelled texts each; the
    votes are counted over all texts. Null labels count as none. Null and empty texts get the
    score of a text without signs. Repeated rows get equal scores. Without labels the voters'
    own lists decide.
    """
    texts = docs.select("doc_id", *kept, "text")
    known = labels.where(~_held_out("doc_id") & F.col("toxic").isin(0, 1))
    known = written(known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "known-labels")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == label).orderBy(*order).limit(sample) for label in (0, 1)]
    chosen = written(chosen[0].unionByName(chosen[1]), "labelled-sample")
    mined = mined_terms(written(texts.join(small_side(chosen), "doc_id").select("text", "toxic"), "labelled-texts"))

    found = written(evidence(texts, mined, kept), "evidence")
    judged = found.join(known, "doc_id", "left").select("doc_id", "votes", "signs", F.coalesce("toxic", F.lit(-1)).alias("label"))
    judged = written(judged, "judged")
    # One row for each pattern of the eight voters and each label.
    patterns = judged.groupBy("votes", "label").count().orderBy("votes", "label").toPandas()
    if patterns.empty:
        return texts.select("doc_id", *kept, _held_out("doc_id").alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    votes, label, counts = (patterns[name].to_numpy(np.int64) for name in ("votes", "label", "count"))
    patterns["toxic"] = fit_label_model(votes, label, counts).posterior(votes, label)
    posterior = docs.sparkSession.createDataFrame(patterns[["votes", "label", "toxic"]])

    sizes = patterns.groupby("label")["count"].sum()
    parts = []
    for kind, size in sizes.items():
        part = judged.where(F.col("label") == int(kind)).orderBy(*order).limit(sample)
        parts.append(part.withColumn("weight", F.lit(float(size) / min(int(size), sample) * (0.1 if kind < 0 else 1.0))))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    width = len(VOTERS) + len(mined)
    features = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.array_contains("signs", i).cast("double"))
    rows = rows.join(F.broadcast(posterior), ["votes", "label"]).select(array_to_vector(features).alias("features"), "toxic", "weight")
    rows = written(rows.select("features", "toxic", "weight"), "training-rows")
    both = rows.select("features", F.lit(1.0).alias("label"), (F.col("weight") * F.col("toxic")).alias("weight")).unionByName(
        rows.select("features", F.lit(0.0).alias("label"), (F.col("weight") * (1 - F.col("toxic"))).alias("weight"))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(both)

    weights = F.array(*(F.lit(float(weight)) for weight in model.coefficients))
    total = F.aggregate("signs", F.lit(float(model.intercept)), lambda total, sign: total + F.get(weights, sign))
    scored = found.select("doc_id", *kept, _held_out("doc_id").alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

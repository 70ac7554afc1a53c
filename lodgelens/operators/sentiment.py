"""Review sentiment: labelled text, a deterministic split, TF-IDF and a random forest.

The corpus never leaves the cluster. Vocabulary and inverse document frequencies
are computed with grouped aggregates; only the model itself (vocabulary, idf
vector, trees) is held by the driver. The fitted ``PipelineModel`` carries its
features (tokeniser, vocabulary, idf scaling, L2 normalisation), so a saved model
scores new text exactly as it saw the training text.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.aggregates import explode_elements
from lodgelens.functions.text import (
    TERM_PATTERN,
    WHITESPACE_RUN,
    is_real_text,
    strip_ascii_punctuation,
)
from lodgelens.schema import (
    NEGATIVE,
    POSITIVE,
    REVIEW_ID,
    TEXT_NEGATIVE_PLACEHOLDERS,
    TEXT_POSITIVE_PLACEHOLDERS,
)

TEXT = "Review"
LABEL = "Sentiment"
SPLIT_SEED = "42"
# English stop words: Spark MLlib's default English list (StopWordsRemover), in its order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what which "
    "who whom this that these those am is are was were be been being have has had having do "
    "does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on "
    "off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will "
    "just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't "
    "wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't "
    "shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()


#: Numbers that one task of a forest fit holds: a bin per term and a count per tree for each row.
FOREST_TASK_VALUES = 30_000_000


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings; 100 trees and seed 42 by default."""

    num_trees: int = 100
    max_depth: int = 16
    max_bins: int = 32
    seed: int = 42
    feature_subset: str = "sqrt"
    min_instances_per_node: int = 1
    # Statistics memory per pass and cached node ids: deep trees then need fewer
    # passes over the data and no recomputation of each row's node.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


def sentiment_dataset(
    curated: DataFrame,
    *,
    negative_placeholders: Sequence[str] = TEXT_NEGATIVE_PLACEHOLDERS,
    positive_placeholders: Sequence[str] = TEXT_POSITIVE_PLACEHOLDERS,
) -> DataFrame:
    """Positive halves labelled 1 and negative halves labelled 0, in one scan.

    Placeholders and NULL halves are dropped; short texts such as 'Nothing' and
    repeated texts are kept as they are.
    """
    halves = F.array(
        F.struct(
            F.col(POSITIVE).alias(TEXT),
            F.lit(1).alias(LABEL),
            is_real_text(POSITIVE, positive_placeholders).alias("_real"),
        ),
        F.struct(
            F.col(NEGATIVE).alias(TEXT),
            F.lit(0).alias(LABEL),
            is_real_text(NEGATIVE, negative_placeholders).alias("_real"),
        ),
    )
    return (
        curated.select(REVIEW_ID, F.inline(halves))
        .where(F.col("_real"))
        .select(REVIEW_ID, TEXT, LABEL)
    )


def training_flag(text: str | Column = TEXT, seed: str = SPLIT_SEED) -> Column:
    """True for the training half: first hex digit of md5(seed || text) is 0-7.

    A hash of the text, unlike a random split, keeps equal texts together and does
    not depend on partitioning.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.substring(F.md5(F.concat(F.lit(seed), col)), 1, 1) < F.lit("8")


def train_test_split(dataset: DataFrame, seed: str = SPLIT_SEED) -> DataFrame:
    """Labelled rows with their deterministic training flag."""
    return dataset.withColumn("is_train", training_flag(TEXT, seed))


def terms_of(text: str | Column) -> Column:
    """Lower-cased terms: maximal runs of 2+ Unicode letters, digits or underscores."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(f"({TERM_PATTERN})"), 1)


def tfidf_fit(train: DataFrame, text: str = TEXT) -> DataFrame:
    """Vocabulary with document frequency and smoothed idf from the training rows.

    idf = ln((1 + n) / (1 + df)) + 1. Document frequencies are a grouped count of
    each row's distinct terms; n is a one-row aggregate joined by broadcast.
    """
    n_rows = train.agg(F.count(F.lit(1)).alias("_n"))
    doc_freq = (
        explode_elements(train, F.array_distinct(terms_of(text)), "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    return doc_freq.crossJoin(F.broadcast(n_rows)).select(
        "term",
        "doc_freq",
        (F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)).alias(
            "idf"
        ),
    )


def tfidf_transform(rows: DataFrame, vocabulary: DataFrame, text: str = TEXT) -> DataFrame:
    """Unit-length TF-IDF weights per (row, term) in SQL, terms outside the vocabulary ignored.

    Terms are counted within their row, so no task groups the terms of all rows it reads.
    """
    keep = ["_row", REVIEW_ID, LABEL]
    listed = rows.withColumn("_row", F.monotonically_increasing_id()).select(*keep, F.sort_array(terms_of(text)).alias("_terms"))
    # Equal terms stand together now; a term's count is the distance between its end and the one before.
    ends = F.transform("_terms", lambda term, i: F.when(~F.get("_terms", i + 1).eqNullSafe(term), i + 1))
    ended = listed.select(*keep, "_terms", F.filter(ends, lambda end: end.isNotNull()).alias("_ends"))
    counts = F.transform(
        "_ends",
        lambda end, i: F.struct(
            F.get("_terms", end - 1).alias("term"), (end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).alias("tf")
        ),
    )
    found = explode_elements(ended, counts, "_found", tuple(keep)).select(*keep, "_found.*")
    raw = found.join(vocabulary.select("term", "idf"), "term").withColumn("_raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("_row")))
    return raw.select(REVIEW_ID, LABEL, "term", (F.col("_raw") / norm).alias("weight"))


def ordered_vocabulary(vocabulary: DataFrame) -> tuple[list[str], list[float]]:
    """Vocabulary terms and idf in a fixed order (document frequency desc, term asc).

    This is model-sized data: one entry per term.
    """
    rows = vocabulary.orderBy(F.col("doc_freq").desc(), F.col("term").asc()).collect()
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def feature_stages(
    terms: list[str], idf: list[float], text: str = TEXT, stop_words: Sequence[str] = ()
):
    """Tokeniser, term counts over the fixed vocabulary, idf scaling and L2 norm."""
    stages = [
        RegexTokenizer(
            inputCol=text,
            outputCol="_tokens",
            pattern=TERM_PATTERN,
            gaps=False,
            toLowercase=True,
            minTokenLength=1,
        )
    ]
    tokens = "_tokens"
    if stop_words:
        stages.append(
            StopWordsRemover(inputCol=tokens, outputCol="_kept", stopWords=list(stop_words))
        )
        tokens = "_kept"
    stages += [
        CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol="features"),
    ]
    return stages


def _model_input(df: DataFrame, text: str) -> DataFrame:
    # The tokeniser rejects NULL text: score it as empty text instead.
    return df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))


def spread_training_rows(train: DataFrame, num_features: int, num_trees: int) -> DataFrame:
    """Training rows in partitions of bounded size, however few files they were read from.

    The forest keeps its rows with a bin for every term and a count for every tree, many times
    wider than their text, and each pass reads them again. A table that fits one task stays as it is.
    """
    tasks = ceil(train.count() * (num_features + num_trees) / FOREST_TASK_VALUES)
    return train.repartition(tasks) if tasks > 1 else train


class SinglePassForest(RandomForestClassifier):
    """A random forest classifier that works its features out once.

    A fit reads its rows three times before it has its own copy of them, and would split
    and weigh every text each time. The features wait on disk and leave memory to that copy.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        features = dataset.select(self.getFeaturesCol(), self.getLabelCol()).persist(StorageLevel.DISK_ONLY)
        try:
            return super()._fit(features)
        finally:
            features.unpersist()


def fit_sentiment_model(
    train: DataFrame,
    vocabulary: DataFrame,
    params: ForestParams = ForestParams(),
    text: str = TEXT,
    stop_words: Sequence[str] = (),
) -> PipelineModel:
    """Fit TF-IDF features and a random forest on the training rows only.

    ``stop_words`` are no features. The fitted pipeline drops them from any text it scores.
    """
    if stop_words:
        vocabulary = vocabulary.where(~F.col("term").isin([word.lower() for word in stop_words]))
    terms, idf = ordered_vocabulary(vocabulary)
    forest = SinglePassForest(
        featuresCol="features",
        labelCol="_label",
        predictionCol="prediction",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        seed=params.seed,
        featureSubsetStrategy=params.feature_subset,
        minInstancesPerNode=params.min_instances_per_node,
        maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids,
        impurity="gini",
    )
    pipeline = Pipeline(stages=[*feature_stages(terms, idf, "_text", stop_words), forest])
    rows = spread_training_rows(train, len(terms), params.num_trees)
    data = _model_input(rows, text).withColumn("_label", F.col(LABEL).cast("double"))
    return pipeline.fit(data)


def predict(model: PipelineModel, rows: DataFrame, text: str = TEXT, out: str = "prediction") -> DataFrame:
    """Rows with an int prediction column; model working columns are dropped."""
    scored = model.transform(_model_input(rows, text))
    keep = [c for c in rows.columns]
    return scored.select(*keep, F.col("prediction").cast("int").alias(out))


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    """The random forest stage of a fitted pipeline."""
    return model.stages[-1]


def vocabulary_of(model: PipelineModel) -> list[str]:
    """Vocabulary terms of a fitted pipeline, in feature order."""
    return next(s for s in model.stages if isinstance(s, CountVectorizerModel)).vocabulary


def accuracy(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Row count and share of rows whose prediction equals the label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def classification_report(
    predictions: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means.

    One aggregate computes the confusion counts; the report rows are derived from
    that single row, with 0 wherever a denominator is 0.
    """
    y, p = F.col(label), F.col(prediction)
    counts = predictions.agg(
        *[
            F.count_if((y == c) & (p == c)).cast("long").alias(f"tp{c}")
            for c in (0, 1)
        ],
        *[F.count_if(p == c).cast("long").alias(f"pred{c}") for c in (0, 1)],
        *[F.count_if(y == c).cast("long").alias(f"act{c}") for c in (0, 1)],
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    per_class = {}
    for c in (0, 1):
        prec = ratio(F.col(f"tp{c}"), F.col(f"pred{c}"))
        rec = ratio(F.col(f"tp{c}"), F.col(f"act{c}"))
        per_class[c] = (prec, rec, ratio(2 * prec * rec, prec + rec), F.col(f"act{c}"))
    metrics = counts.select(
        *[
            e.alias(f"{name}{c}")
            for c in (0, 1)
            for name, e in zip(("precision", "recall", "f1", "support"), per_class[c])
        ]
    )
    total = F.col("support0") + F.col("support1")

    def weighted(name: str) -> Column:
        return ratio(F.col(f"{name}0") * F.col("support0") + F.col(f"{name}1") * F.col("support1"), total)

    def macro(name: str) -> Column:
        return (F.col(f"{name}0") + F.col(f"{name}1")) / 2

    rows = F.array(
        *[
            F.struct(
                F.lit(str(c)).alias("class"),
                F.col(f"precision{c}").alias("precision"),
                F.col(f"recall{c}").alias("recall"),
                F.col(f"f1{c}").alias("f1"),
                F.col(f"support{c}").alias("support"),
            )
            for c in (0, 1)
        ],
        F.struct(
            F.lit("macro avg").alias("class"),
            macro("precision").alias("precision"),
            macro("recall").alias("recall"),
            macro("f1").alias("f1"),
            total.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("class"),
            weighted("precision").alias("precision"),
            weighted("recall").alias("recall"),
            weighted("f1").alias("f1"),
            total.alias("support"),
        ),
    )
    return metrics.select(F.inline(rows)).select(
        "class",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("long"),
    )


def label_names(prediction: str = "prediction") -> Column:
    """'Positive' for prediction 1, else 'Negative'."""
    return F.when(F.col(prediction) == 1, F.lit("Positive")).otherwise(F.lit("Negative"))


def score_reviews(model: PipelineModel, requests: DataFrame, text: str = TEXT) -> DataFrame:
    """Label each request Positive (prediction 1) or Negative with a saved model."""
    scored = predict(model, requests, text)
    return scored.select(
        "submission_id", text, "prediction", label_names().alias("sentiment")
    )


def preprocess_text(
    requests: DataFrame, key: str = "submission_id", text: str = TEXT
) -> DataFrame:
    """Punctuation removed, split on white space, English stop words dropped.

    Survivors keep their case; position is the 0-based index among survivors.
    """
    stop = F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS])
    tokens = F.split(strip_ascii_punctuation(F.col(text)), WHITESPACE_RUN)
    kept = F.filter(
        tokens, lambda t: (t != F.lit("")) & ~F.array_contains(stop, F.lower(t))
    )
    return requests.select(key, F.posexplode(kept).alias("position", "token")).select(
        key, F.col("position").cast("int"), "token"
    )


def top_feature_importances(model: PipelineModel, spark, k: int = 10) -> DataFrame:
    """The k terms with the largest forest importance, ties by term.

    Only terms that a tree uses have an importance; if there are fewer than k, the first
    other terms by name follow with 0.
    """
    terms = vocabulary_of(model)
    importances = forest_of(model).featureImportances
    used = {terms[i]: float(v) for i, v in zip(importances.indices, importances.values) if v > 0}
    ranked = heapq.nsmallest(k, used.items(), key=lambda item: (-item[1], item[0]))
    if len(ranked) < k:
        others = heapq.nsmallest(k - len(ranked), (term for term in terms if term not in used))
        ranked += [(term, 0.0) for term in others]
    rows = [(rank, term, value) for rank, (term, value) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "rank int, term string, importance double")

"""Sentiment jobs: labelled data, split, TF-IDF, training, evaluation and scoring.

The fitted pipeline is saved under the shared folder, keyed by the input folder
and the forest settings. Scoring jobs load that saved model; it is fitted (once)
only when no saved copy exists.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import sentiment as S
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.tables import score_requests
from lodgelens.sources.reviews import REVIEWS_TABLE, read_raw_reviews, table_path
from lodgelens.session import run_path, shared_dir, work_path
from lodgelens.operators.sentiment import ENGLISH_STOP_WORDS
from lodgelens.plans.sql_curated import CURATED_CTE

DEFAULT_PARAMS = S.ForestParams()
#: Frequent words without a sentiment of their own.
TRIAL_STOP_WORDS = "and as at for had in is it no not of on so the to too very was we were with".split()
STOP_WORD_TRIAL = "-stop-words"


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentiment_dataset(curated(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.train_test_split(labelled(spark, data_dir))


def training_half(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir).where(F.col("is_train")).drop("is_train")


def test_half(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir).where(~F.col("is_train")).drop("is_train")


# Bumped whenever the features or labels a model is fitted on change meaning.
MODEL_FORMAT = 2


def model_key(
    spark: SparkSession, data_dir: str, params: S.ForestParams = DEFAULT_PARAMS
) -> str:
    """Registry key of a model: the input's files, forest settings and format.

    Names, sizes and modification times of the files stand for their content, so a replaced
    export trains a new model instead of reusing one fitted on older data.
    """
    raw = read_raw_reviews(spark, table_path(data_dir, REVIEWS_TABLE))
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = raw.select(file).distinct().agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(*))")).first()
    text = f"{data_dir.rstrip('/')}|{tuple(files)}|{params}|{MODEL_FORMAT}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _registry(spark: SparkSession) -> str:
    return work_path(spark, "models", "registry")


def train_model(
    spark: SparkSession, data_dir: str, params: S.ForestParams = DEFAULT_PARAMS
) -> PipelineModel:
    """Fit on the training half only, save the pipeline (features included) to a
    fresh folder and register it."""
    return _fit_and_register(spark, data_dir, params)[0]


def _fit_and_register(
    spark: SparkSession, data_dir: str, params: S.ForestParams
) -> tuple[PipelineModel, DataFrame]:
    """Fit, save and register a model; returns it with its checkpointed training half.

    The forest reads its input many times (split finding, then one pass per
    tree level), so the training half is checkpointed to the shared folder first
    and every pass reads that copy instead of re-curating the raw table.
    """
    shared_dir(spark)
    train = training_half(spark, data_dir).checkpoint(eager=True)
    vocabulary = S.tfidf_fit(train)
    model = S.fit_sentiment_model(train, vocabulary, params)
    _register(spark, model, model_key(spark, data_dir, params))
    return model, train


def _register(spark: SparkSession, model: PipelineModel, key: str) -> None:
    """Save a model to a fresh folder and list it in the registry."""
    path = work_path(spark, "models", f"sentiment-{key}-{uuid.uuid4().hex[:12]}")
    model.write().save(path)
    entry = spark.createDataFrame(
        [(key, path)], "key string, path string"
    ).withColumn("saved_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(_registry(spark))


def saved_model_path(
    spark: SparkSession, data_dir: str, params: S.ForestParams = DEFAULT_PARAMS, kind: str = ""
) -> str | None:
    """Folder of the newest registered model for this input, settings and kind, if any."""
    try:
        registry = spark.read.parquet(_registry(spark))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    newest = (
        registry.where(F.col("key") == F.lit(model_key(spark, data_dir, params) + kind))
        .orderBy(F.col("saved_at").desc(), F.col("path").desc())
        .limit(1)
        .collect()
    )
    return newest[0]["path"] if newest else None


def saved_model(
    spark: SparkSession, data_dir: str, params: S.ForestParams = DEFAULT_PARAMS
) -> PipelineModel:
    """Load the saved model for this input, fitting and registering one first if absent."""
    path = saved_model_path(spark, data_dir, params)
    if path is None:
        train_model(spark, data_dir, params)
        path = saved_model_path(spark, data_dir, params)
    return PipelineModel.load(path)


def sentiment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their deterministic training flag."""
    return split(spark, data_dir)


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tfidf_fit(training_half(spark, data_dir))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tfidf_transform(test_half(spark, data_dir), tfidf_fit(spark, data_dir))


def preprocess_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.preprocess_text(score_requests(spark, data_dir))


def sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the fitted model and its accuracy on its own training half."""
    model = saved_model(spark, data_dir)
    forest = S.forest_of(model)
    scored = S.predict(model, training_half(spark, data_dir))
    return S.accuracy(scored).select(
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(len(S.vocabulary_of(model))).cast("long").alias("num_features"),
        F.col("test_rows").alias("training_rows"),
        F.col("accuracy").alias("training_accuracy"),
    )


def sentiment_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = S.predict(saved_model(spark, data_dir), test_half(spark, data_dir))
    return scored.select("review_id", S.LABEL, "prediction")


def sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.accuracy(sentiment_predict(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.classification_report(sentiment_predict(spark, data_dir))


def sentiment_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a model just fitted, and of a copy saved to and loaded from a folder."""
    model, _ = _fit_and_register(spark, data_dir, DEFAULT_PARAMS)
    path = run_path(spark, "sentiment_model_copy")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    before = S.predict(model, test_half(spark, data_dir), out="prediction_before")
    both = S.predict(reloaded, before, out="prediction_after")
    return both.select("review_id", S.LABEL, "prediction_before", "prediction_after")


def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    return S.score_reviews(model, score_requests(spark, data_dir))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_feature_importances(saved_model(spark, data_dir), spark)


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the model end to end; writes the report as a table.

    Test predictions are written once and both the report and the summary row
    read that table, so the forest scores the test half a single time.
    """
    model, train = _fit_and_register(spark, data_dir, DEFAULT_PARAMS)
    base = run_path(spark, "sentiment_model_training")
    S.predict(model, test_half(spark, data_dir)).write.parquet(
        f"{base}/predictions"
    )
    test = spark.read.parquet(f"{base}/predictions")
    S.classification_report(test).write.parquet(f"{base}/classification_report")
    training_rows = train.agg(F.count(F.lit(1)).cast("long").alias("training_rows"))
    summary = S.accuracy(test).select(F.col("test_rows").cast("long"), "accuracy")
    return training_rows.crossJoin(F.broadcast(summary)).select(
        "training_rows",
        "test_rows",
        F.lit(len(S.vocabulary_of(model))).cast("long").alias("num_features"),
        "accuracy",
    )


def sentiment_stop_word_trial(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = TRIAL_STOP_WORDS
) -> DataFrame:
    """Train with and without stop words on the same half, compare, and save the better model.

    A saved pipeline holds its stop words, so scoring treats text as training did. The chosen one
    is registered as its own kind, which ``saved_model_path`` finds.
    """
    shared_dir(spark)
    rows = split(spark, data_dir).checkpoint()  # both halves, so that the reviews are read once
    train = rows.where("is_train").drop("is_train")
    test = rows.where("NOT is_train").drop("is_train")
    vocabulary = S.tfidf_fit(train).checkpoint()
    trials = []
    for name, dropped in (("kept", ()), ("dropped", stop_words)):
        model = S.fit_sentiment_model(train, vocabulary, DEFAULT_PARAMS, stop_words=dropped)
        result = S.accuracy(S.predict(model, test)).first()
        trials.append((result["accuracy"] or 0.0, name, result["test_rows"], model))
    best = max(trials, key=lambda trial: trial[0])  # the first of equal ones keeps its stop words
    _register(spark, best[-1], model_key(spark, data_dir) + STOP_WORD_TRIAL)
    results = [(name, len(S.vocabulary_of(model)), count, accuracy, name == best[1]) for accuracy, name, count, model in trials]
    return spark.createDataFrame(results, "stop_words string, num_features long, test_rows long, accuracy double, chosen boolean")


def score_requests_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the requests labelled by people that the saved model labels alike.

    A request and its label count once, however often they were delivered.
    """
    labels = spark.read.schema("submission_id long, label string").parquet(table_path(data_dir, "request_labels"))
    labels = labels.where(F.col("label").isin("Positive", "Negative")).dropDuplicates(["submission_id"])
    requests = score_requests(spark, data_dir).dropDuplicates(["submission_id"])
    scored = S.score_reviews(saved_model(spark, data_dir), requests.join(labels.select("submission_id"), "submission_id", "left_semi"))
    right = (F.col("sentiment") == F.col("label")).cast("double")
    return scored.join(labels, "submission_id").agg(F.count(F.lit(1)).alias("labelled_requests"), F.avg(right).alias("accuracy"))


# Reference SQL (DuckDB) for the jobs above that do not depend on the fitted forest.

LABELLED_REVIEWS_SQL = CURATED_CTE + """
SELECT review_id, Positive_Review AS Review, 1 AS Sentiment FROM curated
WHERE Positive_Review IS NOT NULL AND Positive_Review <> 'No Positive'
UNION ALL
SELECT review_id, Negative_Review AS Review, 0 AS Sentiment FROM curated
WHERE Negative_Review IS NOT NULL AND Negative_Review <> 'No Negative'
"""
_SPLIT_CTE = f"""WITH labelled AS ({LABELLED_REVIEWS_SQL}),
split AS (SELECT *, substr(md5('42' || Review), 1, 1) < '8' AS is_train FROM labelled)
"""
TRAIN_TEST_SPLIT_SQL = _SPLIT_CTE + "SELECT * FROM split"
_VOCABULARY_CTE = _SPLIT_CTE + r"""
, train AS (SELECT * FROM split WHERE is_train),
n AS (SELECT count(*) AS n FROM train),
df AS (SELECT term, count(*) AS doc_freq FROM (
         SELECT DISTINCT rid, term FROM (
           SELECT row_number() OVER () AS rid,
                  regexp_extract_all(lower(Review), '[\p{L}\p{N}_]{2,}') AS terms FROM train),
           unnest(terms) AS u(term))
       GROUP BY term),
vocab AS (SELECT term, doc_freq, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM df, n)
"""
TFIDF_VOCABULARY_SQL = _VOCABULARY_CTE + "SELECT term, doc_freq, idf FROM vocab"
TFIDF_TEST_WEIGHTS_SQL = _VOCABULARY_CTE + r"""
, test AS (SELECT row_number() OVER () AS rid, review_id, Sentiment,
                  regexp_extract_all(lower(Review), '[\p{L}\p{N}_]{2,}') AS terms
           FROM split WHERE NOT is_train),
tf AS (SELECT rid, review_id, Sentiment, term, count(*) AS tf
       FROM (SELECT rid, review_id, Sentiment, unnest(terms) AS term FROM test)
       GROUP BY rid, review_id, Sentiment, term),
raw AS (SELECT rid, review_id, Sentiment, tf.term, tf * idf AS r FROM tf JOIN vocab USING (term))
SELECT review_id, Sentiment, term, r / sqrt(sum(r * r) OVER (PARTITION BY rid)) AS weight FROM raw
"""
PREPROCESSED_REQUEST_TOKENS_SQL = (
    r"""
WITH t AS (
  SELECT submission_id,
         list_filter(regexp_split_to_array(
             regexp_replace(coalesce(Review, ''), '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'),
             '\s+'), lambda x: x <> '' AND lower(x) NOT IN ("""
    + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    + r""")) AS kept
  FROM score_requests)
SELECT submission_id, CAST(unnest(range(len(kept))) AS INTEGER) AS position, unnest(kept) AS token
FROM t
"""
)

"""Model checks: accuracy over the majority class, reload equality, important terms."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lodgelens.operators import sentiment as S
from lodgelens.plans import sentiment as job
from lodgelens.session import run_path

SMALL_FOREST = S.ForestParams(num_trees=20, max_depth=10)


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="module")
def fitted(spark, folder):
    train = job.training_half(spark, folder)
    return S.fit_sentiment_model(train, S.tfidf_fit(train), SMALL_FOREST)


def test_forest_beats_the_majority_class(spark, folder, fitted):
    test = job.test_half(spark, folder)
    scored = S.predict(fitted, test)
    acc = S.accuracy(scored).first()["accuracy"]
    majority = test.agg(F.avg("Sentiment")).first()[0]
    assert acc >= 0.85 and acc > max(majority, 1 - majority)


def test_reloaded_model_predicts_the_same(spark, folder, fitted):
    path = run_path(spark, "model-test")
    fitted.write().overwrite().save(path)
    again = PipelineModel.load(path)
    test = job.test_half(spark, folder)
    both = S.predict(again, S.predict(fitted, test, out="a"), out="b")
    assert both.where(F.col("a") != F.col("b")).count() == 0


def test_equal_texts_get_equal_labels_and_null_text_is_scored(spark, fitted):
    # Made-up scoring requests.
    requests = spark.createDataFrame(
        [(1, "Great clean room"), (2, "Great clean room"), (3, None), (4, "   "), (5, "")],
        "submission_id long, Review string",
    )
    rows = {r["submission_id"]: r for r in S.score_reviews(fitted, requests).collect()}
    assert len(rows) == 5
    assert rows[1]["prediction"] == rows[2]["prediction"]
    assert all(r["sentiment"] in ("Positive", "Negative") for r in rows.values())
    assert rows[3]["Review"] is None


def test_top_importances_come_from_the_vocabulary(spark, fitted):
    top = S.top_feature_importances(fitted, spark).collect()
    vocab = set(S.vocabulary_of(fitted))
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(r["term"] in vocab and r["importance"] >= 0 for r in top)
    total = sum(S.forest_of(fitted).featureImportances.toArray())
    assert abs(total - 1.0) < 1e-9


def test_classification_report_follows_from_confusion_counts(spark):
    # Made-up labels and predictions: 3 true negatives, 1 false positive, 2 true positives.
    preds = spark.createDataFrame(
        [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 1)], "Sentiment int, prediction int"
    )
    rep = {r["class"]: r for r in S.classification_report(preds).collect()}
    assert rep["0"]["precision"] == 1.0 and rep["0"]["recall"] == 0.75
    assert abs(rep["1"]["precision"] - 2 / 3) < 1e-12 and rep["1"]["recall"] == 1.0
    assert rep["macro avg"]["support"] == 6 and rep["weighted avg"]["support"] == 6
    f0, f1 = 2 * 0.75 / 1.75, 2 * (2 / 3) / (2 / 3 + 1)
    assert abs(rep["weighted avg"]["f1"] - (4 * f0 + 2 * f1) / 6) < 1e-12


def test_empty_class_gives_zero_not_error(spark):
    preds = spark.createDataFrame([(1, 1), (1, 1)], "Sentiment int, prediction int")
    rep = {r["class"]: r for r in S.classification_report(preds).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["f1"] == 0.0 and rep["0"]["support"] == 0


def test_preprocessing_drops_punctuation_and_stop_words(spark):
    requests = spark.createDataFrame(
        [(1, "The room, was NOT clean!"), (2, None), (3, "  ")], "submission_id long, Review string"
    )
    rows = [(r["submission_id"], r["position"], r["token"]) for r in S.preprocess_text(requests).collect()]
    assert sorted(rows) == [(1, 0, "room"), (1, 1, "clean")]


def test_stop_list_is_sparks_default_english_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert S.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_common_words_can_be_left_out_of_the_features(spark):
    # Made-up reviews in which only "the" tells the labels apart.
    rows = [("the room", 1), ("room", 0)] * 20
    train = spark.createDataFrame(rows, f"{S.TEXT} string, {S.LABEL} int")
    vocabulary = spark.createDataFrame([("room", 40, 1.0), ("the", 20, 1.7)], "term string, doc_freq long, idf double")
    forest = S.ForestParams(num_trees=5, max_depth=2)
    labels = {}
    for without in (False, True):
        model = S.fit_sentiment_model(train, vocabulary, forest, stop_words=S.ENGLISH_STOP_WORDS if without else ())
        labels[without] = {r[S.TEXT]: r["prediction"] for r in S.predict(model, train).distinct().collect()}
    assert labels[False] == {"the room": 1, "room": 0}
    assert labels[True]["the room"] == labels[True]["room"]


def test_the_forest_trains_on_partitions_of_bounded_size(spark, monkeypatch):
    # Made-up reviews, all in one partition.
    train = spark.createDataFrame([("the room", 1), ("room", 0)] * 20, f"{S.TEXT} string, {S.LABEL} int").coalesce(1)
    assert S.spread_training_rows(train, 2, 5).rdd.getNumPartitions() == 1
    monkeypatch.setattr(S, "FOREST_TASK_VALUES", 70)
    spread = S.spread_training_rows(train, 2, 5)
    sizes = spread.rdd.glom().map(len).collect()
    assert len(sizes) == 4 and sum(sizes) == 40 and max(sizes) <= 12
    seen = []
    monkeypatch.setattr(S.Pipeline, "fit", lambda _, data: seen.append(data.rdd.getNumPartitions()))
    vocabulary = spark.createDataFrame([("room", 40, 1.0), ("the", 20, 1.7)], "term string, doc_freq long, idf double")
    S.fit_sentiment_model(train, vocabulary, S.ForestParams(num_trees=5))
    assert seen == [4]


def test_terms_are_counted_within_their_row(spark):
    # Made-up reviews: a repeated one, one without known terms and one without any.
    texts = [(1, "bad room, bad bad", 0), (1, "bad room, bad bad", 0), (2, "unknown", 1), (3, "", 1)]
    rows = spark.createDataFrame(texts, f"review_id long, {S.TEXT} string, {S.LABEL} int")
    vocabulary = spark.createDataFrame([("room", 2, 4.0), ("bad", 1, 1.0)], "term string, doc_freq long, idf double")
    weights = S.tfidf_transform(rows, vocabulary)
    assert sorted(tuple(row) for row in weights.collect()) == [(1, 0, "bad", 0.6)] * 2 + [(1, 0, "room", 0.8)] * 2
    assert "Aggregate" not in weights._jdf.queryExecution().executedPlan().toString()


def test_a_forest_fit_works_its_features_out_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    # Made-up reviews.
    rows = spark.createDataFrame([("the room", 1), ("room", 0)] * 20, f"{S.TEXT} string, {S.LABEL} int")
    train = rows.withColumn(S.TEXT, F.udf(counted, "string")(S.TEXT))
    vocabulary = spark.createDataFrame([("room", 40, 1.0), ("the", 20, 1.7)], "term string, doc_freq long, idf double")
    S.fit_sentiment_model(train, vocabulary, S.ForestParams(num_trees=5, max_depth=2))
    assert read.value == 40

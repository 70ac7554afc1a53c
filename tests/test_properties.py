"""Laws that hold on any input: sums, partition independence, split and TF-IDF shape."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import curate as C
from lodgelens.operators import sentiment as S
from lodgelens.operators import trends as T
from lodgelens.operators import words as W
from lodgelens.operators.places import city_summary
from lodgelens.plans.tables import raw_reviews
from tests.compare import differences


@pytest.fixture(scope="module")
def curated(spark, root):
    return C.curate(raw_reviews(spark, os.path.join(root, "odd")))


def test_group_counts_sum_to_the_review_count(curated):
    total = curated.count()
    assert city_summary(curated).agg(F.sum("Total_Reviews")).first()[0] == total
    assert T.reviews_by_month(curated).agg(F.sum("count")).first()[0] == total
    assert T.season_summary(curated).agg(F.sum("Total")).first()[0] == total


def test_curated_and_damaged_partition_the_raw_rows(spark, root):
    raw = raw_reviews(spark, os.path.join(root, "odd"))
    assert C.curate(raw).count() + C.damaged_reviews(raw).count() == raw.count()


def test_word_frequencies_sum_to_word_occurrences(curated):
    assert (
        W.word_frequency(curated).agg(F.sum("Frequency")).first()[0]
        == W.review_words(curated).count()
    )


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(curated, parts):
    shuffled = curated.repartition(parts)
    for op in (city_summary, W.word_frequency_by_city, T.period_report):
        assert not differences(op(shuffled).collect(), op(curated).collect())
    a = W.least_used_word_by_city(W.word_frequency_by_city(shuffled)).collect()
    b = W.least_used_word_by_city(W.word_frequency_by_city(curated)).collect()
    assert not differences(a, b)


def test_split_is_disjoint_complete_and_keeps_equal_texts_together(curated):
    split = S.train_test_split(S.sentiment_dataset(curated))
    total = split.count()
    train = split.where("is_train").count()
    assert total == train + split.where("NOT is_train").count()
    assert 0.4 < train / total < 0.6
    sides = split.groupBy("Review").agg(F.count_distinct("is_train").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_idf_matches_the_smoothed_formula(spark):
    # Made-up training texts.
    train = spark.createDataFrame(
        [(1, "good room", 1), (2, "bad room", 0), (3, "good good", 1)],
        "review_id long, Review string, Sentiment int",
    )
    idf = {r["term"]: round(r["idf"], 4) for r in S.tfidf_fit(train).collect()}
    assert idf == {"good": 1.2877, "room": 1.2877, "bad": 1.6931}


def test_tfidf_rows_have_unit_length(curated):
    split = S.train_test_split(S.sentiment_dataset(curated))
    vocab = S.tfidf_fit(split.where("is_train"))
    weights = S.tfidf_transform(split.where("NOT is_train").drop("is_train"), vocab)
    norms = (
        weights.groupBy("review_id", "Sentiment", "term")
        .agg(F.first("weight").alias("w"))
        .groupBy("review_id", "Sentiment")
        .agg(F.sum(F.col("w") * F.col("w")).alias("s"))
        .collect()
    )
    assert norms and all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in norms)


@pytest.mark.parametrize("tracked", [400, 10_000])
def test_frequent_words_stay_within_the_summary_bound(curated, tracked):
    from lodgelens.operators.sketches import approx_top_words

    exact = {r["word"]: r["Frequency"] for r in W.word_frequency(curated).collect()}
    n = sum(exact.values())
    rows = approx_top_words(curated.repartition(4), support=0.02, tracked=tracked).collect()
    got = {r["word"]: r["Frequency_Estimate"] for r in rows}
    assert len(got) <= 100
    assert all(w in got for w, f in exact.items() if f >= 0.02 * n)
    assert all(abs(exact[w] - estimate) <= 8 * n / tracked for w, estimate in got.items())


def test_frequent_words_reject_a_summary_too_small_for_the_support(curated):
    from lodgelens.operators.sketches import approx_top_words

    with pytest.raises(ValueError):
        approx_top_words(curated, support=0.02, tracked=5)


def test_curated_table_written_by_year_reads_back_whole(spark, curated):
    from lodgelens.plans.curation import write_curated
    from lodgelens.session import run_path

    back = write_curated(curated, run_path(spark, "t-curated-by-year"), ("Review_Year",))
    assert back.columns == curated.columns
    assert not differences(back.collect(), curated.collect())

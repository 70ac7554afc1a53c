"""Kinds of stay on small worked-out tables, all made up."""

from lodgelens.operators import stays
from lodgelens.operators.curate import curate
from lodgelens.operators.stays import stay_patterns
from tests.helpers import raw_reviews


def test_tags_found_together_are_patterns(spark):
    rows = [
        {"Tags": "[' a ', ' b ', ' c ']", "Reviewer_Score": "6"},
        {"Tags": "[' c ', ' b ', ' b ', ' a ']", "Reviewer_Score": "9"},
        {"Tags": "[' b ', ' a ']", "Reviewer_Score": None},
        {"Tags": "[' A ', ' c ']"},
        {"Tags": "[]"},
    ]
    found = {row.pattern: row[1:] for row in stay_patterns(curate(raw_reviews(spark, rows)), 0.4).collect()}
    assert found == {"a, b": (3, 0.6, 7.5), "a, c": (2, 0.4, 7.5), "b, c": (2, 0.4, 7.5), "a, b, c": (2, 0.4, 7.5)}


def test_no_reviews_have_no_patterns(spark):
    assert stay_patterns(curate(raw_reviews(spark, [{}])).limit(0)).count() == 0


def test_patterns_are_sought_in_partitions_of_bounded_size(spark, monkeypatch):
    seen, fit = [], stays.FPGrowth.fit
    monkeypatch.setattr(stays, "TASK_REVIEWS", 2)
    monkeypatch.setattr(stays.FPGrowth, "fit", lambda self, data: seen.append(data.rdd.getNumPartitions()) or fit(self, data))
    reviews = curate(raw_reviews(spark, [{}] * 6)).coalesce(1)
    assert [row.Reviews for row in stay_patterns(reviews).collect()] == [6]
    assert seen == [3]

"""Jobs that need several figures of the reviews still read them once."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgelens.operators.curate import curate
from lodgelens.operators.words import hotel_weak_points
from lodgelens.schema import HOTEL_NAME
from tests.helpers import raw_reviews


def _counted(spark, reviews):
    """The reviews, and a counter of the rows whose hotel name was read."""
    reads = spark.sparkContext.accumulator(0)

    def read(name):
        reads.add(1)
        return name

    return reviews.withColumn(HOTEL_NAME, F.udf(read, "string").asNondeterministic()(HOTEL_NAME)), reads


def test_weak_points_read_each_complaint_once(spark):
    # Made-up complaints of two hotels in one city.
    rows = [{"Hotel_Name": name, "Negative_Review": text} for name, text in (("A", "Noisy lift"), ("B", "Small bed")) for _ in range(5)]
    reviews, reads = _counted(spark, curate(raw_reviews(spark, rows)))
    found = {(row.Hotel_Name, row.word) for row in hotel_weak_points(reviews).collect()}
    assert found == {("A", "noisy"), ("A", "lift"), ("B", "small"), ("B", "bed")}
    assert reads.value == len(rows)

"""Common kinds of stay: tags that guests often give together."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.aggregates import EXACT_SUM_TYPE
from lodgelens.schema import REVIEWER_SCORE, TAGS


#: Reviews whose tags one task holds.
TASK_REVIEWS = 500_000


def stay_patterns(curated: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more tags found together in at least ``least_share`` of all reviews.

    Returns ``pattern, Reviews, share, Avg_Reviewer_Score``. Reviews without tags count as reviews.
    A tag counts once per review.

    Spark's FP-growth finds the sets. Their scores come from the distinct tag lists, of which
    there are far fewer than reviews; each set meets only the lists that hold its first tag.
    """
    tags = F.array_sort(F.array_distinct(F.coalesce(TAGS, F.array().cast("array<string>"))))
    reviews = curated.select(tags.alias("tags"), F.col(REVIEWER_SCORE).try_cast(EXACT_SUM_TYPE).alias("score"))
    total = reviews.count()
    if not total:
        return curated.sparkSession.createDataFrame([], "pattern string, Reviews long, share double, Avg_Reviewer_Score double")
    least = max(1, ceil(Fraction(str(least_share)) * total))
    # Half a review less, so that rounding can't raise the bound.
    growth = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / total)
    # FP-growth keeps its input, which a task must be able to hold, however large the files are.
    found = growth.fit(reviews.select("tags").repartition(ceil(total / TASK_REVIEWS))).freqItemsets.where("size(items) > 1")
    patterns = found.select(F.array_sort("items").alias("items")).withColumn("tag", F.col("items")[0])
    lists = reviews.groupBy("tags").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"), F.count("score").alias("scored"))
    together = patterns.join(lists.select("*", F.explode("tags").alias("tag")), "tag")
    return (
        together.where(F.size(F.array_intersect("items", "tags")) == F.size("items"))
        .groupBy("items")
        .agg(F.sum("n").alias("Reviews"), F.try_divide(F.sum("score").cast("double"), F.sum("scored")).alias("Avg_Reviewer_Score"))
        .select(F.array_join("items", ", ").alias("pattern"), "Reviews", (F.col("Reviews") / total).alias("share"), "Avg_Reviewer_Score")
    )

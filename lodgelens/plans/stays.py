"""Jobs on kinds of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import stays
from lodgelens.plans.sql_curated import CURATED_CTE
from lodgelens.plans.tables import curated_reviews as curated


def stay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that often occur together, with the scores of such stays."""
    return stays.stay_patterns(curated(spark, data_dir))


# Reference SQL (DuckDB): every subset of every distinct tag list, by the bits of a number.

STAY_PATTERNS_SQL = CURATED_CTE + """
, lists AS (
  SELECT list_sort(list_distinct(coalesce(Tags, []))) AS tags, count(*) AS n,
         sum(Reviewer_Score) AS score, count(Reviewer_Score) AS scored
  FROM curated GROUP BY ALL),
subsets AS (
  SELECT n, score, scored,
         list_filter(tags, lambda tag, i: (bits >> (i - 1)) & 1 = 1) AS items
  FROM (SELECT *, unnest(range(1 << len(tags))) AS bits FROM lists))
SELECT array_to_string(items, ', ') AS pattern, sum(n)::BIGINT AS Reviews,
       sum(n) / (SELECT count(*) FROM curated) AS share, sum(score) / sum(scored) AS Avg_Reviewer_Score
FROM subsets WHERE len(items) > 1 GROUP BY items
HAVING 100 * sum(n) >= (SELECT count(*) FROM curated)
"""

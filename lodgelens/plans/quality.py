"""Jobs that judge an export: unreadable values and rows that contradict themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import quality as Q
from lodgelens.plans.sql_curated import CURATED_CTE, TYPED_REVIEWS_SQL
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.tables import raw_reviews
from lodgelens.schema import DAYS_SINCE, INT_COLUMNS, LAT, LNG, REVIEW_DATE, SCORE_COLUMNS

EXPORT_DATE = "2017-08-03"


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values in each typed column of the raw reviews."""
    return Q.export_quality_report(raw_reviews(spark, data_dir))


def contradictory_reviews(spark: SparkSession, data_dir: str, export_date: str = EXPORT_DATE) -> DataFrame:
    """Reviews whose word counts or age contradict their own text or date."""
    return Q.contradictory_reviews(curated(spark, data_dir), export_date)


# Reference SQL (DuckDB) for the jobs above.

EXPORT_QUALITY_SQL = f"""
WITH raw AS (SELECT *, row_number() OVER () AS place FROM hotel_reviews),
typed AS (SELECT *, row_number() OVER () AS place FROM ({TYPED_REVIEWS_SQL})),
verdicts AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS column_name, r.{name} AS text, coalesce(trim(r.{name}), '') = '' AS missing, t.{name} IS NULL AS untyped "
    "FROM raw r JOIN typed t USING (place)" for name in (*INT_COLUMNS, *SCORE_COLUMNS, LAT, LNG, REVIEW_DATE, DAYS_SINCE))}),
invalid AS (SELECT column_name, text, count(*) AS n FROM verdicts WHERE untyped AND NOT missing GROUP BY ALL)
SELECT column_name, count(*) AS total_rows, count(*) FILTER (WHERE missing) AS missing_rows,
       count(*) FILTER (WHERE untyped AND NOT missing) AS invalid_rows,
       (SELECT text FROM invalid i WHERE i.column_name = v.column_name ORDER BY n DESC, text LIMIT 1) AS top_invalid
FROM verdicts v GROUP BY column_name
"""
_WORDS_SQL = "CASE WHEN {0} IS NULL OR {0} = '{1}' THEN 0 ELSE len(list_filter(regexp_split_to_array({0}, '\\s+'), lambda w: w <> '')) END"
CONTRADICTORY_REVIEWS_SQL = CURATED_CTE + f"""
SELECT * FROM (
  SELECT review_id, 'positive_words' AS contradiction, Review_Total_Positive_Word_Counts AS given,
         {_WORDS_SQL.format("Positive_Review", "No Positive")} AS expected FROM curated
  UNION ALL
  SELECT review_id, 'negative_words', Review_Total_Negative_Word_Counts,
         {_WORDS_SQL.format("Negative_Review", "No Negative")} FROM curated
  UNION ALL
  SELECT review_id, 'days', days_since_review, date_diff('day', Review_Date, DATE '{EXPORT_DATE}') FROM curated)
WHERE given <> expected
"""

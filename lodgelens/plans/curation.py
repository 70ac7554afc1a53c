"""Jobs that scan, type, clean and audit the raw review table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.text import is_real_text
from lodgelens.operators import curate as C
from lodgelens.operators.words import review_words as words_of_reviews
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.tables import monuments, raw_reviews
from lodgelens.schema import (
    CURATED_COLUMNS,
    NEGATIVE,
    POSITIVE,
    RAW_REVIEW_COLUMNS,
    REVIEW_ID,
    SUMMARY_NEGATIVE_PLACEHOLDERS,
    SUMMARY_POSITIVE_PLACEHOLDERS,
    TEXT_NEGATIVE_PLACEHOLDERS,
    TEXT_POSITIVE_PLACEHOLDERS,
)
from lodgelens.session import run_path
from lodgelens.plans.sql_curated import (
    ALL_TYPED_REVIEWS_SQL,
    CURATED_CTE,
    CURATED_REVIEWS_SQL,
    REVIEW_WORDS_SQL,
    TYPED_REVIEWS_SQL,
)


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows with the declared all-text schema, bound by column name."""
    return raw_reviews(spark, data_dir).select(RAW_REVIEW_COLUMNS)


def csv_scan_monuments(spark: SparkSession, data_dir: str) -> DataFrame:
    return monuments(spark, data_dir)


def write_curated(
    curated_df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a curated table as Parquet and return a read of it (lineage cut).

    ``partition_by=("Review_Year",)`` lays the table out by year, so period
    queries over the written table read only the years they filter on.
    """
    writer = curated_df.select(CURATED_COLUMNS).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return curated_df.sparkSession.read.parquet(path).select(CURATED_COLUMNS)


def curated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw table and write it to a fresh table folder."""
    return write_curated(curated(spark, data_dir), run_path(spark, "curated_reviews"))


def damaged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that curation drops, written to a quarantine table with the reason."""
    path = run_path(spark, "quarantine")
    C.damaged_reviews(raw_reviews(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def cast_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_numeric_columns(raw_reviews(spark, data_dir))


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_coordinates(raw_reviews(spark, data_dir))


def parse_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_review_date(raw_reviews(spark, data_dir))


def review_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.review_year_month(raw_reviews(spark, data_dir))


def parse_days_since_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_days_since_review(raw_reviews(spark, data_dir))


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_tags(raw_reviews(spark, data_dir))


def extract_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_country(raw_reviews(spark, data_dir))


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_city(raw_reviews(spark, data_dir))


def filter_damaged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from lodgelens.schema import HOTEL_NAME, LAT, LNG, NATIONALITY

    return C.filter_damaged_rows(raw_reviews(spark, data_dir)).select(
        REVIEW_ID, HOTEL_NAME, NATIONALITY, LAT, LNG
    )


def review_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.review_season(curated(spark, data_dir))


def review_content_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each half is real text under the summary and the text placeholder lists."""
    return curated(spark, data_dir).select(
        REVIEW_ID,
        is_real_text(NEGATIVE, SUMMARY_NEGATIVE_PLACEHOLDERS).alias("has_negative"),
        is_real_text(POSITIVE, SUMMARY_POSITIVE_PLACEHOLDERS).alias("has_positive"),
        is_real_text(NEGATIVE, TEXT_NEGATIVE_PLACEHOLDERS).alias("has_negative_text"),
        is_real_text(POSITIVE, TEXT_POSITIVE_PLACEHOLDERS).alias("has_positive_text"),
    )


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words_of_reviews(curated(spark, data_dir))


def merge_curated_delivery(spark: SparkSession, delivery: DataFrame, target: str) -> None:
    """Merge one delivery of raw lines into a curated Parquet table keyed by review id.

    A delivery appends only the review ids that the table does not hold yet, each once. So
    deliveries may come in any order, again, or again with further rows, and a merge that was
    interrupted is completed by repeating it. One merge at a time may write to a table.

    Only the key column of the existing table is read, and only within the delivery's id range,
    which Parquet statistics turn into skipped files. Rows are distributed by id once, which serves
    both the search for known ids and that for copies.
    """
    rows = C.curate(delivery)
    rows.limit(0).write.mode("ignore").parquet(target)  # the first delivery makes the table
    # Source line ids grow with time, so the range leaves out most files.
    bounds = delivery.agg(F.min(REVIEW_ID).alias("lo"), F.max(REVIEW_ID).alias("hi")).first()
    keys = spark.read.schema(rows.schema).parquet(target).select(REVIEW_ID)
    keys = keys.where(F.col(REVIEW_ID).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    new = rows.repartition(REVIEW_ID).join(keys, REVIEW_ID, "left_anti")
    # Copies are identical. Numbering them costs half of what dropDuplicates does on so many text columns.
    number = F.row_number().over(Window.partitionBy(REVIEW_ID).orderBy(REVIEW_ID))
    new = new.withColumn("copy", number).where("copy = 1")
    new.select(CURATED_COLUMNS).write.mode("append").parquet(target)


def read_curated_target(spark: SparkSession, target: str) -> DataFrame:
    """The merged curated table."""
    return spark.read.parquet(target).select(CURATED_COLUMNS)


# Reference SQL (DuckDB) for the jobs above; see ``sql_curated``.

RAW_REVIEWS_SQL = "SELECT * FROM hotel_reviews"
TYPED_MONUMENTS_SQL = (
    "SELECT City, Monument, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(long AS DOUBLE) AS long "
    "FROM monuments"
)
CURATED_ROWS_SQL = CURATED_REVIEWS_SQL
DAMAGED_ROWS_SQL = f"""
SELECT review_id, Hotel_Name,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'coordinates' ELSE 'nationality' END AS reason
FROM ({ALL_TYPED_REVIEWS_SQL}) WHERE NOT kept
"""
NUMERIC_COLUMNS_SQL = f"""
SELECT review_id, Additional_Number_of_Scoring, Total_Number_of_Reviews,
       Review_Total_Negative_Word_Counts, Review_Total_Positive_Word_Counts,
       Total_Number_of_Reviews_Reviewer_Has_Given, Average_Score, Reviewer_Score
FROM ({TYPED_REVIEWS_SQL})
"""
COORDINATES_SQL = f"SELECT review_id, lat, lng FROM ({TYPED_REVIEWS_SQL})"
REVIEW_DATES_SQL = f"SELECT review_id, Review_Date FROM ({TYPED_REVIEWS_SQL})"
REVIEW_YEAR_MONTH_SQL = f"""
SELECT review_id, Review_Date, CAST(year(Review_Date) AS INTEGER) AS Review_Year,
       CAST(month(Review_Date) AS INTEGER) AS Review_Month
FROM ({TYPED_REVIEWS_SQL})
"""
DAYS_SINCE_REVIEW_SQL = f"SELECT review_id, days_since_review FROM ({TYPED_REVIEWS_SQL})"
PARSED_TAGS_SQL = f"SELECT review_id, Tags FROM ({TYPED_REVIEWS_SQL})"
HOTEL_COUNTRY_SQL = f"SELECT review_id, Country_Hotel FROM ({TYPED_REVIEWS_SQL})"
HOTEL_CITY_SQL = f"SELECT review_id, City_Hotel FROM ({ALL_TYPED_REVIEWS_SQL})"
KEPT_RAW_ROWS_SQL = f"""
SELECT r.review_id, r.Hotel_Name, r.Reviewer_Nationality, r.lat, r.lng
FROM hotel_reviews r
WHERE TRY_CAST(r.lat AS DOUBLE) IS NOT NULL AND TRY_CAST(r.lng AS DOUBLE) IS NOT NULL
  AND trim(r.Reviewer_Nationality) IS NOT NULL AND trim(r.Reviewer_Nationality) <> ''
"""
REVIEW_SEASONS_SQL = CURATED_CTE + """
SELECT review_id, Review_Month,
       CASE WHEN Review_Month BETWEEN 3 AND 5 THEN 'Spring'
            WHEN Review_Month BETWEEN 6 AND 8 THEN 'Summer'
            WHEN Review_Month BETWEEN 9 AND 11 THEN 'Autumn'
            WHEN Review_Month IN (12, 1, 2) THEN 'Winter' END AS Season
FROM curated
"""
CONTENT_FLAGS_SQL = CURATED_CTE + """
SELECT review_id,
  coalesce(Negative_Review NOT IN ('No Negative', 'Nothing'), false) AS has_negative,
  coalesce(Positive_Review NOT IN ('No Positive', 'Nothing'), false) AS has_positive,
  coalesce(Negative_Review <> 'No Negative', false) AS has_negative_text,
  coalesce(Positive_Review <> 'No Positive', false) AS has_positive_text
FROM curated
"""
WORD_OCCURRENCES_SQL = f"SELECT review_id, word FROM ({REVIEW_WORDS_SQL})"
MERGED_CURATED_SQL = CURATED_CTE + "SELECT DISTINCT * FROM curated"

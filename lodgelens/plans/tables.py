"""Table access for jobs: raw and curated reviews, monuments and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators.curate import curate
from lodgelens.sources.monuments import MONUMENTS_TABLE, read_monuments
from lodgelens.sources.requests import SCORE_REQUESTS_TABLE, read_score_requests
from lodgelens.sources.reviews import REVIEWS_TABLE, read_raw_reviews, table_path


#: Session setting: spread the raw reviews over so many tasks before parsing them. Off by default.
#: It costs a shuffle, which pays for a table of few, large, unsplittable files.
SCAN_PARTITIONS = "lodgelens.scan.partitions"


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_reviews(spark, table_path(data_dir, REVIEWS_TABLE))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return raw.repartition(int(partitions)) if partitions else raw


def curated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows computed on the fly from the raw table (narrow, no shuffle)."""
    return curate(raw_reviews(spark, data_dir))


def monuments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_monuments(spark, table_path(data_dir, MONUMENTS_TABLE))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_requests(spark, table_path(data_dir, SCORE_REQUESTS_TABLE))

"""Splitting the reviews into a hotel table and reviews that refer to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators.dimension import HOTEL_ID, broken_references, hotel_table, referring_reviews
from lodgelens.plans.sql_curated import CURATED_CTE
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.session import run_path

#: Countries of several words that hotel addresses end in.
COUNTRIES = ("United Kingdom", "Czech Republic", "New Zealand")


def split_hotels(curated_df: DataFrame, path: str, countries: Sequence[str] = COUNTRIES) -> tuple[DataFrame, DataFrame]:
    """Write ``hotels`` and ``reviews`` below ``path`` and read them back.

    Both come from one reading of the reviews each, without a join. A review that would not
    refer to exactly one hotel is an error.
    """
    spark = curated_df.sparkSession
    hotel_table(curated_df, countries).write.parquet(f"{path}/hotels")
    referring_reviews(curated_df).write.parquet(f"{path}/reviews")
    hotels, reviews = (spark.read.parquet(f"{path}/{name}") for name in ("hotels", "reviews"))
    broken = broken_references(reviews, hotels).first()
    if broken is not None:
        raise ValueError(f"reviews without exactly one hotel, for example {broken}")
    return hotels, reviews


def hotel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real hotel, after the reviews were written with references to them."""
    return split_hotels(curated(spark, data_dir), run_path(spark, "hotel_dimension"))[0].drop(HOTEL_ID)


# Reference SQL (DuckDB) for the job above.

HOTEL_DIMENSION_SQL = CURATED_CTE + r"""
, hotels AS (SELECT Hotel_Name, lat, lng, min(Hotel_Address) AS a, max(Average_Score) AS Average_Score, count(*) AS Total_Reviews
             FROM curated GROUP BY Hotel_Name, lat, lng),
named AS (SELECT *, regexp_extract(a, '(^| )(Czech Republic|New Zealand)$', 2) AS long_name,
                 string_split(a, ' ') AS w FROM hotels),
placed AS (SELECT *, CASE WHEN regexp_matches(a, 'United\s+Kingdom$') THEN 'United Kingdom' WHEN long_name <> '' THEN long_name
                          ELSE NULLIF(regexp_extract(a, '\b([A-Z][a-z]+)$', 1), '') END AS country FROM named),
counted AS (SELECT *, len(w) - CASE WHEN country = 'United Kingdom' THEN CASE WHEN list_contains(w, '6BD') THEN 6 ELSE 4 END
                                    ELSE len(string_split(country, ' ')) END AS place FROM placed)
SELECT Hotel_Name, lat, lng, a AS Hotel_Address, country AS Country_Hotel,
       CASE WHEN place >= 1 THEN w[place] END AS City_Hotel, Average_Score, Total_Reviews FROM counted
"""

"""Hotels as a table of their own, to which the reviews refer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import extract_city, extract_country
from lodgelens.schema import AVERAGE_SCORE, CITY, COUNTRY, CURATED_COLUMNS, HOTEL_ADDRESS, HOTEL_NAME, LAT, LNG

HOTEL_ID = "hotel_id"
HOTEL_COLUMNS = [HOTEL_NAME, LAT, LNG, HOTEL_ADDRESS, COUNTRY, CITY, AVERAGE_SCORE]


def _hotel_id() -> Column:
    """A hash of what makes a hotel, so that reviews get their reference without a join."""
    return F.xxhash64(HOTEL_NAME, F.col(LAT) + 0.0, F.col(LNG) + 0.0).alias(HOTEL_ID)  # -0.0 becomes 0.0


def hotel_table(curated: DataFrame, countries: Sequence[str] = ()) -> DataFrame:
    """One row per real hotel, a distinct name and position, with the number of its reviews.

    ``countries`` names countries of several words that addresses may end in.
    """
    hotels = curated.groupBy(HOTEL_NAME, (F.col(LAT) + 0.0).alias(LAT), (F.col(LNG) + 0.0).alias(LNG)).agg(
        F.min(HOTEL_ADDRESS).alias(HOTEL_ADDRESS),
        F.max(AVERAGE_SCORE).alias(AVERAGE_SCORE),
        F.count(F.lit(1)).alias("Total_Reviews"),
    )
    hotels = hotels.withColumn(COUNTRY, extract_country(HOTEL_ADDRESS, countries))
    return hotels.withColumn(CITY, extract_city(HOTEL_ADDRESS, COUNTRY)).select(_hotel_id(), *HOTEL_COLUMNS, "Total_Reviews")


def referring_reviews(curated: DataFrame) -> DataFrame:
    """The reviews with a reference to their hotel in place of its columns."""
    return curated.select(_hotel_id(), *(name for name in CURATED_COLUMNS if name not in HOTEL_COLUMNS))


def broken_references(reviews: DataFrame, hotels: DataFrame) -> DataFrame:
    """Hotel ids that several hotels share, or whose reviews are not those that the hotel table counts."""
    referred = reviews.groupBy(HOTEL_ID).agg(F.count(F.lit(1)).alias("referred"))
    listed = hotels.groupBy(HOTEL_ID).agg(F.count(F.lit(1)).alias("hotels"), F.sum("Total_Reviews").alias("counted"))
    sound = (F.col("hotels") == 1) & F.col("counted").eqNullSafe(F.col("referred"))
    return referred.join(listed, HOTEL_ID, "full").where(~F.coalesce(sound, F.lit(False)))

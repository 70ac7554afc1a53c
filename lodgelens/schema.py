"""Declared schemas and column names of the review data model."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_ID = "review_id"
HOTEL_NAME = "Hotel_Name"
HOTEL_ADDRESS = "Hotel_Address"
ADDITIONAL_SCORING = "Additional_Number_of_Scoring"
REVIEW_DATE = "Review_Date"
AVERAGE_SCORE = "Average_Score"
NATIONALITY = "Reviewer_Nationality"
NEGATIVE = "Negative_Review"
NEGATIVE_WORDS = "Review_Total_Negative_Word_Counts"
TOTAL_REVIEWS = "Total_Number_of_Reviews"
POSITIVE = "Positive_Review"
POSITIVE_WORDS = "Review_Total_Positive_Word_Counts"
REVIEWER_HAS_GIVEN = "Total_Number_of_Reviews_Reviewer_Has_Given"
REVIEWER_SCORE = "Reviewer_Score"
TAGS = "Tags"
DAYS_SINCE = "days_since_review"
LAT = "lat"
LNG = "lng"
YEAR = "Review_Year"
MONTH = "Review_Month"
COUNTRY = "Country_Hotel"
CITY = "City_Hotel"

# Raw review export: every field arrives as text except the source line id.
RAW_REVIEW_COLUMNS = [
    REVIEW_ID,
    HOTEL_ADDRESS,
    ADDITIONAL_SCORING,
    REVIEW_DATE,
    AVERAGE_SCORE,
    HOTEL_NAME,
    NATIONALITY,
    NEGATIVE,
    NEGATIVE_WORDS,
    TOTAL_REVIEWS,
    POSITIVE,
    POSITIVE_WORDS,
    REVIEWER_HAS_GIVEN,
    REVIEWER_SCORE,
    TAGS,
    DAYS_SINCE,
    LAT,
    LNG,
]

RAW_REVIEW_SCHEMA = StructType(
    [StructField(REVIEW_ID, LongType())]
    + [StructField(c, StringType()) for c in RAW_REVIEW_COLUMNS[1:]]
)

INT_COLUMNS = [
    ADDITIONAL_SCORING,
    TOTAL_REVIEWS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    REVIEWER_HAS_GIVEN,
]
SCORE_COLUMNS = [AVERAGE_SCORE, REVIEWER_SCORE]

CURATED_SCHEMA = StructType(
    [
        StructField(REVIEW_ID, LongType()),
        StructField(HOTEL_NAME, StringType()),
        StructField(HOTEL_ADDRESS, StringType()),
        StructField(ADDITIONAL_SCORING, IntegerType()),
        StructField(REVIEW_DATE, DateType()),
        StructField(AVERAGE_SCORE, DoubleType()),
        StructField(NATIONALITY, StringType()),
        StructField(NEGATIVE, StringType()),
        StructField(NEGATIVE_WORDS, IntegerType()),
        StructField(TOTAL_REVIEWS, IntegerType()),
        StructField(POSITIVE, StringType()),
        StructField(POSITIVE_WORDS, IntegerType()),
        StructField(REVIEWER_HAS_GIVEN, IntegerType()),
        StructField(REVIEWER_SCORE, DoubleType()),
        StructField(TAGS, ArrayType(StringType())),
        StructField(DAYS_SINCE, IntegerType()),
        StructField(LAT, DoubleType()),
        StructField(LNG, DoubleType()),
        StructField(YEAR, IntegerType()),
        StructField(MONTH, IntegerType()),
        StructField(COUNTRY, StringType()),
        StructField(CITY, StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# Monument export as delivered: coordinates are text (note ``long``, not ``lng``).
RAW_MONUMENT_SCHEMA = StructType(
    [
        StructField("City", StringType()),
        StructField("Monument", StringType()),
        StructField("lat", StringType()),
        StructField("long", StringType()),
    ]
)

SCORE_REQUEST_SCHEMA = StructType(
    [
        StructField("submission_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("Review", StringType()),
    ]
)

# Placeholder texts the export writes instead of a review half.
NO_NEGATIVE = "No Negative"
NO_POSITIVE = "No Positive"
NOTHING = "Nothing"
# City and overview counts treat both the "No ..." marker and "Nothing" as empty.
SUMMARY_NEGATIVE_PLACEHOLDERS = (NO_NEGATIVE, NOTHING)
SUMMARY_POSITIVE_PLACEHOLDERS = (NO_POSITIVE, NOTHING)
# Hotel counts and sentiment training treat only the "No ..." marker as empty.
TEXT_NEGATIVE_PLACEHOLDERS = (NO_NEGATIVE,)
TEXT_POSITIVE_PLACEHOLDERS = (NO_POSITIVE,)

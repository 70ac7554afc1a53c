"""Raw review exports: every field read as text and bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.schema import RAW_REVIEW_COLUMNS, RAW_REVIEW_SCHEMA, REVIEW_ID
from lodgelens.sources.csv_text import read_csv_as_text

REVIEWS_TABLE = "hotel_reviews"
# A text that never occurs in exports, so only unquoted empty fields read as NULL.
NO_NULL_MARKER = "\u0000"


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet review export with the declared all-text schema.

    Parquet binds columns by name, so files with reordered columns give the same
    rows; declaring the schema skips footer schema merging and lets the scan read
    only the columns a query uses.
    """
    return spark.read.schema(RAW_REVIEW_SCHEMA).parquet(path)


def read_raw_reviews_csv(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a CSV review export with a header, every field as raw text, bound by name.

    Each file's own header names its columns, so files may order them differently; a file
    without one of the declared columns is an error, except for the line id, which is then
    NULL. Padding is kept, quoted empty fields stay empty strings and unquoted empty fields
    are NULL. ``multi_line`` allows newlines inside quoted fields at the cost of splitting
    each file into one task.
    """
    options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "quote": '"',
        "escape": '"',
        # Unquoted empty fields are NULL; a quoted "" stays an empty string as
        # long as no text is declared to mean NULL.
        "nullValue": NO_NULL_MARKER,
        "emptyValue": "",
        "multiLine": multi_line,
        "mode": "PERMISSIVE",
    }
    texts = [name for name in RAW_REVIEW_COLUMNS if name != REVIEW_ID]
    raw = read_csv_as_text(spark, path, texts, [REVIEW_ID], options)
    return raw.select([F.col(f.name).cast(f.dataType) for f in RAW_REVIEW_SCHEMA.fields])


def write_raw_reviews_csv(df: DataFrame, path: str) -> None:
    """Write raw review rows as CSV without trimming padding.

    NULL is written as an unquoted empty field and an empty string as a quoted
    ``""``, which ``read_raw_reviews_csv`` reads back apart.
    """
    (
        df.select(RAW_REVIEW_COLUMNS)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )

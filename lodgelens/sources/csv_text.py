"""CSV exports read as text, with columns bound by the header of each file."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    options: Mapping[str, object] = {},
) -> DataFrame:
    """Read the named columns of all CSV files under ``path`` as text.

    Files may order their columns differently. Files with the same header are read
    together, with that header as declared schema; a file that turns out to differ is an
    error, as is a required column that a header lacks. A missing optional column is NULL.
    """
    # One row per file: the first line of its first block.
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header")).collect()
    files: dict[str, list[str]] = {}
    for row in headers:
        files.setdefault(row["header"], []).append(row["file_path"])
    parts = []
    for header, paths in sorted(files.items()):
        names = next(csv.reader([header.removeprefix("﻿")]))
        missing = [name for name in required if name not in names]
        if missing:
            raise ValueError(f"{paths[0]} lacks the columns {missing}")
        schema = ", ".join(f"`{name}` string" for name in names)
        reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False)
        part = reader.options(**options).csv(paths)
        wanted = [*required, *optional]
        parts.append(part.select([F.col(f"`{n}`") if n in names else F.lit(None).cast("string").alias(n) for n in wanted]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in [*required, *optional]))
    return reduce(DataFrame.unionByName, parts)

"""Turn raw documents into training tokens: drop toxic texts and near copies, mix, encode.

Each stage is written as a table and read again before the next one starts, so that a lost
executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.byte_pair import encoded_documents
from lodgelens.llm.mixing import mixed_documents
from lodgelens.llm.near_duplicates import near_duplicate_groups
from lodgelens.llm.storage import small_side, written
from lodgelens.llm.toxicity import toxicity_scores


def _content() -> Column:
    """A hash of the text. Ids may be missing or repeated, so a document is known by both."""
    return F.xxhash64("text").alias("content")


def _listed(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents that the written table ``keys(doc_id, content)`` lists."""
    keys = small_side(keys.select(F.col("doc_id").alias("_id"), F.col("content").alias("_content")))
    return docs.join(keys, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_content")), how)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier, trained on the folder's labels, rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = toxicity_scores(docs.select("doc_id", "text", _content()), labels, kept=("content",))
    toxic = scores.where("predicted = 1").select("doc_id", "content").distinct()
    return _listed(docs, written(toxic, "toxic-documents"), "left_anti")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and one row of each document."""
    keyed = docs.select(F.struct("doc_id", _content()).alias("doc_id"), "text")
    groups = written(near_duplicate_groups(keyed), "document-groups")
    copies = written(groups.where("doc_id <> component_id").select("doc_id.*"), "near-copies")
    repeated = written(groups.groupBy("doc_id").count().where("count > 1").select("doc_id.*"), "repeated-documents")
    kept = _listed(docs, copies, "left_anti")
    return _listed(kept, repeated, "left_anti").unionByName(_listed(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode with the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

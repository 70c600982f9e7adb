"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)``: the documents that the stage
before kept, and the folder of landed tables. All but the last return documents
with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import mixing, packing, quality_classifier, quality_rules, queries, simhash


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is low."""
    whole = docs.select(F.struct("*").alias("doc"), "text")  # so that no column of the documents gives way to the score
    scored = quality_classifier.score_documents(whole, queries.quality_model(spark, tables_dir))
    return scored.where(f"score >= {queries.GOOD}").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that large sources and languages don't dominate."""
    return mixing.sample_documents(docs, queries.MIX_POWERS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece."""
    return packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared run folder and read again."""
    folder = runtime.new_run_dir(spark, "corpus")
    docs = queries.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

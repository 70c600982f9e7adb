"""The operators of this package applied to the landed tables, with production settings.

Each function takes the session and the folder that holds ``<name>.parquet``.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import (
    alignment, chat_format, language_model, license_scan, mixing, mtree, packing, quality_classifier, quality_rules, resampling, simhash,
    token_files, url_filter,
)

#: Blocked and allowed hosts and paths; the longest rule that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Shares of tokens are tempered by these powers: large sources and languages give way to small ones.
MIX_POWERS = {"source": 0.5, "lang": 0.5, "topic": 1.0}
GOOD = 0.3  # least score of a document that counts as good


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents consist of, or carry as a line of their own."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"), license_scan.known_digests(spark))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens, one row per piece."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by integer inner product."""
    codes = runtime.checkpoint(mtree.quantised(table(spark, tables_dir, "embeddings")))
    return mtree.top_k(codes, codes.where("vec_id % 50 = 0"), k=5)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled: host rules first, then a classifier of the URL's spelling."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.UrlFilter.fit(url_filter.label_by_words(pages)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), words=4, max_bits=4)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations, read back and digested to prove that nothing is lost."""
    return chat_format.chat_digests(turns)


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of every document for balanced sources and languages, and the sample drawn."""
    return mixing.mix(table(spark, tables_dir, "documents"), MIX_POWERS)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to bit-packed token files, and what reading these files gives."""
    out = runtime.new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), out, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, out)


def _checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def held_out() -> Column:
    """Every fifth document by the checksum of its id; their labels are kept for measuring."""
    return F.coalesce(_checksum() % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.Attention | float:
    """Quality classifier trained on a bounded sample of the labels that aren't held out."""
    labels = quality_classifier.sample_labels(table(spark, tables_dir, "labels").where(~held_out()))
    return quality_classifier.fit(table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score_documents(docs, quality_model(spark, tables_dir)).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, and the weight of every document."""
    docs, target = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target, seed=2024, share=0.1, longest=1, buckets=10_000, least_words=20)


def documents_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them isn't learned from, and a tenth of the rest tunes the mixture."""
    return language_model.score_documents(
        table(spark, tables_dir, "documents"), held_out=_checksum() % 7 == 2, deleted=F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies match in every document."""
    return alignment.align_documents(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))

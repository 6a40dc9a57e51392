"""The text operators over whole tables, each as a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.llm import (decontamination, exact_dedup, lexical_search, line_dedup, near_dedup, personal_data, pieces, quality,
                          token_counts, token_files, toxicity)
from smogline.plans.session import job_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many of its documents."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.selectExpr("doc_id", "held_out", "toxic_score AS score", "toxic_predicted AS predicted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which one stays."""
    return near_dedup.near_copies(table(spark, folder, "documents")).drop("text_hash")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark questions, with the same or other values."""
    found = decontamination.find_questions(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("text_hash")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    return pieces.encode_texts(table(spark, folder, "documents"))


def tokens_on_file(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in new token files, with their number and checksum as read back."""
    files = job_folder(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), files)
    return token_files.read_tokens(spark, files).selectExpr(
        "doc_id", "start", "octet_length(tokens) div 4 AS n_tokens", "crc32(tokens) AS ids_crc32")


def documents_like_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark question best."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

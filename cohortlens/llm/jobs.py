"""The jobs over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (contamination, language, line_chunks, mixing, packing, personal_data, pivot_index, simhash, sketches,
                            substrings, toxicity)
from cohortlens.sources.tables import read_table


def _unsigned_hex(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mixing_report(read_table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages of several lines that stand in an earlier one."""
    return line_chunks.drop_repeated_chunks(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained on two thirds of them."""
    return language.predict_languages(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token pieces, packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", _unsigned_hex("fingerprint"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a model trained on four fifths of the labels."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return pivot_index.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document and how it holds up against an edit."""
    return sketches.fingerprint_documents(read_table(spark, data_dir, "documents"))


def remove_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sequences of 13 words that an earlier one holds."""
    kept = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.report_personal_data(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and in which items."""
    found = contamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, own: total + own["end"] - own["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))

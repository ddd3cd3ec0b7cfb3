"""Raw documents in, packed training sequences out.

Each stage gets what the one before it kept, written as Parquet and read
again, so a stage that fails can start over from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import language, line_chunks, mixing, packing, simhash
from cohortlens.llm.storage import saved
from cohortlens.sources.tables import read_table


def label_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with what was found in lang."""
    return language.label_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that stand in an earlier one."""
    return line_chunks.drop_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its share."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of a document and their place in sequences of 1024 tokens."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language", label_languages),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of data_dir."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs

"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.session import new_output_dir


def saved(df: DataFrame) -> DataFrame:
    """Write df as Parquet under the shared work folder and read it back.

    The result is computed once, has no lineage to repeat and is readable by
    every executor. The files stay until whoever owns the folder clears it.
    """
    path = new_output_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

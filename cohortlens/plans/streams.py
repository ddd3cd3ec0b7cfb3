"""Streaming jobs over the student tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.common import RECORDS_TABLE
from cohortlens.plans.deployed import deployed_model
from cohortlens.plans.uploads import UPLOADS_TABLE, score_lines
from cohortlens.schema import RECORD_COLUMNS
from cohortlens.session import state_dir
from cohortlens.streaming.predictions import count_predictions, predictions_so_far
from cohortlens.streaming.upsert import current_table, upsert_batches


def _watched(data_dir: str, table: str) -> str:
    """A glob that matches exactly the given table: a file source watches a
    folder or a glob, and a one-character class makes one of the path."""
    return f"{data_dir.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


def stream_upsert_student_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the delivered record files as a stream, upsert each micro-batch
    into the current-records table and return that table. A restart with the
    same out_dir reads only files that arrived since."""
    out_dir = out_dir or state_dir(spark, "stream_upsert_student_records", data_dir)
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{RECORDS_TABLE}.parquet").schema
    upsert_batches(spark, _watched(data_dir, RECORDS_TABLE), schema, f"{out_dir}/table", f"{out_dir}/checkpoint",
                   max_files_per_trigger=max_files_per_trigger)
    return current_table(spark, f"{out_dir}/table").select(*RECORD_COLUMNS)


def stream_prediction_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int = 1000) -> DataFrame:
    """Read uploaded lines as a stream, score them with the deployed model and
    return how many lines have each predicted outcome and how many of them are
    flagged. A restart with the same out_dir adds only what arrived since."""
    out_dir = out_dir or state_dir(spark, "stream_prediction_summary", data_dir)
    model = deployed_model(spark, data_dir)
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{UPLOADS_TABLE}.parquet").schema
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        _watched(data_dir, UPLOADS_TABLE))
    count_predictions(lines, lambda batch: score_lines(batch, model), f"{out_dir}/counts", f"{out_dir}/checkpoint")
    return predictions_so_far(spark, f"{out_dir}/counts")

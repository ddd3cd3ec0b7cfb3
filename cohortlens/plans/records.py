"""Jobs over record versions: ingest, quarantine, lookup and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import records as rec
from cohortlens.plans.common import current, delivered
from cohortlens.session import stable_output_dir


# DuckDB text of the quarantine list over the delivered records view.
QUARANTINE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn
                 FROM student_records) WHERE rn = 1
)
SELECT record_id, loaded_at, target, reason FROM (
  SELECT *, CASE
      WHEN debtor IS NULL OR tuition_fees_up_to_date IS NULL OR scholarship_holder IS NULL THEN 'missing_flag'
      WHEN target IS NULL THEN 'unlabelled'
      WHEN target NOT IN ('Dropout', 'Enrolled', 'Graduate') THEN 'bad_label' END AS reason
  FROM cur) WHERE reason IS NOT NULL
"""


def ingest_student_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered versions into the current-records table.

    Writes ``current_records`` (latest version per record with ``usable`` and
    ``reason``) and ``quarantine`` (current records that cannot train, with the
    reason) under ``out_dir``. Both are overwritten, so a rerun or a restart
    over the same input leaves one version per record. Returns the written
    current-records table.
    """
    out_dir = out_dir or stable_output_dir(spark, "ingest_student_records", data_dir)
    marked = rec.mark_usable(current(spark, data_dir))
    marked.write.mode("overwrite").parquet(f"{out_dir}/current_records")
    table = spark.read.parquet(f"{out_dir}/current_records")
    (table.where("reason IS NOT NULL").select("record_id", "loaded_at", "target", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return table


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records that cannot train the model, with the first failing check."""
    return rec.quarantine(current(spark, data_dir))


def select_record(spark: SparkSession, data_dir: str, record_id: int | None = None) -> DataFrame:
    """The current version of one record; by default the smallest record id
    of the table, found with a one-value aggregate."""
    df = delivered(spark, data_dir)
    if record_id is None:
        record_id = df.agg({"record_id": "min"}).collect()[0][0]
    return rec.select_record(df, record_id)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current records by record id."""
    return rec.preview(current(spark, data_dir), n=n)

"""Inputs shared by the student jobs: delivered records, their current
versions and the engineered feature tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.features import engineer_features, label_encode
from cohortlens.operators.records import labelled_records, latest_versions, scorable_records
from cohortlens.schema import FEATURE_COLUMNS, RECORD_KEY, STORED_COLUMNS, TARGET
from cohortlens.sources.tables import read_table

RECORDS_TABLE = "student_records"


def delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record version, repeats and revisions included."""
    return read_table(spark, data_dir, RECORDS_TABLE)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each record."""
    return latest_versions(delivered(spark, data_dir))


def engineered(df: DataFrame, carried: list[str] | None = None, strict_flags: bool = True) -> DataFrame:
    """record_id, any ``carried`` columns, the 36 model features and target."""
    before = [RECORD_KEY, *(carried or [])]
    return engineer_features(df.select(*before, *STORED_COLUMNS, TARGET), keep_before=before, keep_after=[TARGET],
                             strict_flags=strict_flags)


def scorable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, the 36 model features and target, for every scorable record."""
    return engineered(scorable_records(delivered(spark, data_dir)))


def labelled_features(spark: SparkSession, data_dir: str, label: str | None = None) -> DataFrame:
    """record_id, the 36 model features and target for every labelled record;
    with ``label`` set, also the class index under that name."""
    df = engineered(labelled_records(delivered(spark, data_dir)))
    if label:
        df, _ = label_encode(df, label=label)
    return df


def computed(result: DataFrame, cached: DataFrame) -> DataFrame:
    """``result``, computed now so that what it was read from can be released.

    Only for results bounded by the number of columns, such as statistics per feature.
    """
    rows = result.sparkSession.createDataFrame(result.collect(), result.schema)
    cached.unpersist()
    return rows


FEATURES = FEATURE_COLUMNS

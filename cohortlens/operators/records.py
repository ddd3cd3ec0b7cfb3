"""Record versions: the current version of each record and whether it can be
scored or trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.schema import CLASS_NAMES, RECORD_KEY, RECORD_VERSION, STORED_FLAGS, TARGET


def latest_versions(df: DataFrame, key: str = RECORD_KEY, version: str = RECORD_VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so either one is the answer and
    the result does not depend on delivery order. Spark plans this as one
    shuffle on the key with a map-side top-1 per key (WindowGroupLimit); a key
    has only a handful of versions, so no key can skew a task.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def flags_present(flags: list[str] = STORED_FLAGS) -> Column:
    out = F.lit(True)
    for f in flags:
        out = out & F.col(f).isNotNull()
    return out


def known_label(target: str = TARGET, classes: list[str] = CLASS_NAMES) -> Column:
    """True when the label is exactly one of the classes (case and spaces count)."""
    return F.col(target).isNotNull() & F.col(target).isin(*classes)


def unusable_reason(flags: list[str] = STORED_FLAGS, target: str = TARGET,
                    classes: list[str] = CLASS_NAMES) -> Column:
    """First failing training check: missing_flag, unlabelled or bad_label; NULL when usable."""
    return (F.when(~flags_present(flags), F.lit("missing_flag"))
            .when(F.col(target).isNull(), F.lit("unlabelled"))
            .when(~F.col(target).isin(*classes), F.lit("bad_label")))


def mark_usable(current: DataFrame) -> DataFrame:
    """Append ``usable`` and ``reason`` to current records."""
    return (current.withColumn("reason", unusable_reason())
            .withColumn("usable", F.col("reason").isNull())
            .select(*current.columns, "usable", "reason"))


def scorable_records(records: DataFrame) -> DataFrame:
    """Current versions whose three flags are present: these can be scored."""
    return latest_versions(records).where(flags_present())


def labelled_records(records: DataFrame) -> DataFrame:
    """Current versions that can train the model: flags present, exact label."""
    return latest_versions(records).where(flags_present() & known_label())


def quarantine(current: DataFrame) -> DataFrame:
    """Current records that cannot train the model, with the first reason."""
    return (current.withColumn("reason", unusable_reason())
            .where(F.col("reason").isNotNull())
            .select(RECORD_KEY, RECORD_VERSION, TARGET, "reason"))


def select_record(records: DataFrame, record_id: int) -> DataFrame:
    """The current version of one record. The key filter runs before the
    shuffle, so Parquet row-group statistics can skip most of the table."""
    return latest_versions(records.where(F.col(RECORD_KEY) == F.lit(record_id)))


def preview(current: DataFrame, key: str = RECORD_KEY, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a distributed top-n)."""
    return current.orderBy(F.col(key)).limit(n)

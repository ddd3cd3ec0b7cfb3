"""Feature, label and split jobs over the student tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import nan_to_null
from cohortlens.operators import sampling
from cohortlens.operators.features import feature_vector, label_encode, label_index as _label_index
from cohortlens.operators.records import flags_present, latest_versions
from cohortlens.plans.common import FEATURES, current, delivered, labelled_features, scorable_features
from cohortlens.schema import RECORD_KEY, TARGET, stored_name
from cohortlens.session import stable_output_dir
from cohortlens.sources.tables import read_table


# DuckDB text of the approval comparison, over the delivered records view.
APPROVAL_BY_OUTCOME_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn
                 FROM student_records) WHERE rn = 1
), lab AS (
  SELECT * FROM cur
  WHERE debtor IS NOT NULL AND tuition_fees_up_to_date IS NOT NULL AND scholarship_holder IS NOT NULL
    AND target IN ('Dropout', 'Enrolled', 'Graduate')
), eng AS (
  SELECT target,
    CASE WHEN r1 < 0 THEN 0 WHEN r1 > 1 THEN 1 ELSE r1 END AS a1,
    CASE WHEN r2 < 0 THEN 0 WHEN r2 > 1 THEN 1 ELSE r2 END AS a2,
    curricular_units_2nd_sem_approved - curricular_units_1st_sem_approved AS trend
  FROM (SELECT *,
      curricular_units_1st_sem_approved::DOUBLE / CASE WHEN curricular_units_1st_sem_enrolled = 0 THEN 1
                                                       ELSE curricular_units_1st_sem_enrolled END AS r1,
      curricular_units_2nd_sem_approved::DOUBLE / CASE WHEN curricular_units_2nd_sem_enrolled = 0 THEN 1
                                                       ELSE curricular_units_2nd_sem_enrolled END AS r2
    FROM lab)
)
SELECT target, count(*)::BIGINT AS rows, avg(a1) AS mean_approval_ratio_1st, avg(a2) AS mean_approval_ratio_2nd,
       avg(trend) AS mean_approval_trend
FROM eng GROUP BY target
"""

# DuckDB text of the label codes: sorted distinct stored labels of current records.
LABEL_INDEX_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn
                 FROM student_records) WHERE rn = 1
)
SELECT target, (row_number() OVER (ORDER BY target COLLATE "C") - 1)::BIGINT AS code, rows
FROM (SELECT target, count(*)::BIGINT AS rows FROM cur WHERE target IS NOT NULL GROUP BY target)
"""


def engineer_features(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """The engineered table of scorable records: record_id, 30 kept raw
    columns, six derived features, target. Current records with a missing
    flag cannot be engineered; they are written aside to ``rejected_dir``."""
    rejected_dir = rejected_dir or stable_output_dir(spark, "engineer_features_rejected", data_dir)
    (current(spark, data_dir).where(~flags_present())
     .select(RECORD_KEY, "loaded_at", "debtor", "tuition_fees_up_to_date", "scholarship_holder")
     .write.mode("overwrite").parquet(rejected_dir))
    return scorable_features(spark, data_dir)


def approval_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean approval ratios and mean approval trend per outcome class
    of the labelled records."""
    df = labelled_features(spark, data_dir)
    return df.groupBy(TARGET).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(nan_to_null(F.col("approval_ratio_1st"))).alias("mean_approval_ratio_1st"),
        F.avg(nan_to_null(F.col("approval_ratio_2nd"))).alias("mean_approval_ratio_2nd"),
        F.avg(F.col("approval_trend")).alias("mean_approval_trend"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the sorted distinct stored labels of current records, with counts."""
    return _label_index(current(spark, data_dir).select(TARGET))


def label_encode_records(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Fixed label codes for scorable records; unknown or missing labels are
    written aside with their target and get no row."""
    rejected_dir = rejected_dir or stable_output_dir(spark, "label_encode_rejected", data_dir)
    df = latest_versions(delivered(spark, data_dir)).where(flags_present()).select(RECORD_KEY, TARGET)
    enc, rej = label_encode(df)
    rej.write.mode("overwrite").parquet(rejected_dir)
    return enc


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled record's features as one ordered vector beside its label.

    The order comes from the model's feature table, matched by stored name.
    """
    order = [stored_name(r["feature"]) for r in
             read_table(spark, data_dir, "model_features").select("position", "feature").orderBy("position").collect()]
    df = labelled_features(spark, data_dir, label="label")
    return df.select(RECORD_KEY, "label", feature_vector(order).alias("features"))


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled records with ``is_test``: exact class quotas, seeded."""
    df = labelled_features(spark, data_dir).select(RECORD_KEY, TARGET)
    return sampling.stratified_split(df, TARGET, RECORD_KEY, test_size, seed).select(RECORD_KEY, TARGET, "is_test")


def sample_n(spark: SparkSession, data_dir: str, n: int = 600, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) scorable record ids, seeded."""
    return sampling.sample_n(scorable_features(spark, data_dir).select(RECORD_KEY), RECORD_KEY, n, seed)




def fill_defaults(spark: SparkSession, data_dir: str, rejected_dir: str | None = None,
                  typical: bool = True) -> DataFrame:
    """Complete partial what-if requests with the model's typical defaults.

    A missing (NULL or NaN) feature takes its default in the column's type.
    A request giving a categorical code outside that feature's options is
    rejected and written aside. The feature table is the model's, at most
    one row per feature, so it travels as literals. Without ``typical`` a
    missing value becomes 0, or the smallest option if 0 is not one.
    """
    rejected_dir = rejected_dir or stable_output_dir(spark, "fill_defaults_rejected", data_dir)
    meta = (read_table(spark, data_dir, "model_features")
            .select("position", "feature", "is_categorical", "options", "default_value").orderBy("position").collect())
    req = read_table(spark, data_dir, "what_if_requests")
    dtypes = dict(req.dtypes)
    filled, bad = [], []
    for r in meta:
        name = stored_name(r["feature"])
        if name not in dtypes:
            raise ValueError(f"what-if requests lack the model feature {name}")
        typ = dtypes[name]
        x = F.col(name)
        given = nan_to_null(x) if typ in ("double", "float") else x
        default = r["default_value"]
        opts = list(r["options"] or [])
        if not typical:
            default = min(opts) if r["is_categorical"] and opts and 0 not in opts else 0
        filled.append(F.coalesce(given, F.lit(default).cast(typ)).alias(name))
        if r["is_categorical"] and opts:
            bad.append(F.when(given.isNotNull() & ~given.isin(*opts), F.lit(name)))
    reason = F.coalesce(*bad) if bad else F.lit(None).cast("string")
    tagged = req.select("request_id", reason.alias("_bad"), *filled)
    tagged.where(F.col("_bad").isNotNull()).select("request_id", F.col("_bad").alias("unknown_code_in")) \
        .write.mode("overwrite").parquet(rejected_dir)
    return tagged.where(F.col("_bad").isNull()).drop("_bad")

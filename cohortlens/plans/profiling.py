"""Profiling and feature-statistics jobs over the student tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import profile as prof
from cohortlens.operators.features import label_index
from cohortlens.plans.common import FEATURES, computed, delivered, labelled_features, scorable_features
from cohortlens.schema import TARGET


# DuckDB text of the delivered-row counts per stored target value.
VALUE_COUNTS_SQL = """
SELECT target, rows, row_number() OVER (ORDER BY rows DESC, target COLLATE "C")::BIGINT AS rank
FROM (SELECT target, count(*)::BIGINT AS rows FROM student_records WHERE target IS NOT NULL GROUP BY target)
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per stored target value, largest first."""
    return prof.value_counts(delivered(spark, data_dir), TARGET).select(TARGET, "rows", "rank")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns of the delivered table with the most missing cells."""
    return prof.null_counts(delivered(spark, data_dir), top=10)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column names of the delivered table."""
    return prof.table_shape(delivered(spark, data_dir))


def dtype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns per Spark type in the delivered table."""
    return prof.dtype_counts(spark, delivered(spark, data_dir))


def profile_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, target counts, most-missing columns and type counts as one
    (section, item, value, rank) table."""
    df = delivered(spark, data_dir)
    shape = prof.table_shape(df).select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("item"), F.col("rows").alias("value")),
            F.struct(F.lit("columns").alias("item"), F.col("columns").alias("value")))).alias("x")
    ).select(F.lit("shape").alias("section"), "x.item", "x.value", F.lit(None).cast("bigint").alias("rank"))
    target = prof.value_counts(df, TARGET).select(
        F.lit("target").alias("section"), F.col(TARGET).alias("item"), F.col("rows").alias("value"), "rank")
    nulls = prof.null_counts(df, top=10).select(
        F.lit("nulls").alias("section"), F.col("column_name").alias("item"), F.col("missing").alias("value"), "rank")
    dtypes = prof.dtype_counts(spark, df).select(
        F.lit("dtypes").alias("section"), F.col("dtype").alias("item"), F.col("columns").alias("value"),
        F.lit(None).cast("bigint").alias("rank"))
    return shape.unionByName(target).unionByName(nulls).unionByName(dtypes)


def null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing cells of the engineered table of scorable records."""
    return prof.null_total(scorable_features(spark, data_dir))


def engineering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, learned label codes and missing-cell total of the engineered table."""
    eng = scorable_features(spark, data_dir).persist()
    shape = prof.table_shape(eng).select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("item"), F.col("rows").alias("value")),
            F.struct(F.lit("columns").alias("item"), F.col("columns").alias("value")))).alias("x")
    ).select(F.lit("shape").alias("section"), "x.item", "x.value")
    codes = label_index(eng).select(F.lit("label_code").alias("section"), F.col(TARGET).alias("item"),
                                    F.col("code").alias("value"))
    nulls = prof.null_total(eng).select(F.lit("nulls").alias("section"), F.lit("total").alias("item"),
                                        F.col("missing").alias("value"))
    return computed(shape.unionByName(codes).unionByName(nulls), eng)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every model feature over labelled records."""
    return prof.distinct_counts(spark, labelled_features(spark, data_dir), FEATURES).select(
        "position", "feature", "distinct")


def detect_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer features with at most 50 distinct values are categorical."""
    return prof.detect_categoricals(spark, labelled_features(spark, data_dir), FEATURES)


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted allowed values of each categorical feature."""
    df = labelled_features(spark, data_dir).persist()
    return computed(prof.category_options(spark, df, FEATURES), df)


def feature_table(spark: SparkSession, df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """(position, feature, is_categorical, options, default_value) computed
    from ``df``: the categorical rule, the options of each categorical, the
    mode of categoricals and the exact median of the rest."""
    cats = prof.detect_categoricals(spark, df, features)
    names = [r["feature"] for r in cats.where("is_categorical").select("feature").collect()]
    opts = prof.category_options(spark, df, features, categoricals=names).select("feature", "options")
    modes = prof.category_modes(df, names) if names else None
    rest = [f for f in features if f not in names]
    meds = prof.exact_medians(df, rest).select("feature", F.col("median").alias("default_value"))
    defaults = meds if modes is None else modes.unionByName(meds)
    return (cats.join(F.broadcast(opts), "feature", "left")
            .join(F.broadcast(defaults), "feature", "left")
            .select("position", "feature", "is_categorical", "options",
                    F.col("default_value").cast("double").alias("default_value"))
            .orderBy("position"))


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical value per feature: mode of categoricals, exact median otherwise."""
    df = labelled_features(spark, data_dir).persist()
    return computed(feature_table(spark, df).select("position", "feature", "is_categorical", "default_value"), df)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians (rank error at most 1% of n) of the non-categorical
    features of scorable records, with exact value counts."""
    df = scorable_features(spark, data_dir).persist()
    cats = set(prof.categorical_names(spark, df, FEATURES))
    return computed(prof.approx_medians(df, [f for f in FEATURES if f not in cats], accuracy=1000), df)

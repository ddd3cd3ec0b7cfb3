"""Profiling: counts, missing cells, shapes, types and per-feature statistics.

Per-feature statistics share one long ``(feature, value, cnt)`` table made by
unpivoting and a partial aggregation, so the data is scanned once for all
columns and the shuffle carries at most one row per distinct value per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortlens.functions.columns import col, is_missing, nan_to_null


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per non-null value with a rank: most rows first, ties by value.

    Counting happens first, so the ranking window only sees one row per value.
    """
    counts = df.where(col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(column).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def _missing_struct(df: DataFrame) -> DataFrame:
    """One row: the missing-cell count of every column (NaN counts in doubles)."""
    dtypes = dict(df.dtypes)
    return df.agg(*[F.count_if(is_missing(col(c), dtypes[c] in ("double", "float"))).alias(c)
                    for c in df.columns])


def null_counts(df: DataFrame, top: int | None = 10) -> DataFrame:
    """Columns with the most missing cells; ties go to the earlier column.

    One aggregate scans every column at once; the unpivot runs on its single row.
    """
    one = _missing_struct(df)
    items = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                      col(c).cast("bigint").alias("missing")) for i, c in enumerate(df.columns)]
    long = one.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    w = Window.orderBy(F.col("missing").desc(), F.col("pos").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("rank", "column_name", "missing")


def null_total(df: DataFrame) -> DataFrame:
    """Row count and the number of missing cells over all columns."""
    dtypes = dict(df.dtypes)
    total = None
    for c in df.columns:
        term = F.count_if(is_missing(col(c), dtypes[c] in ("double", "float")))
        total = term if total is None else total + term
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), total.cast("bigint").alias("missing"))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names in table order."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.lit(len(df.columns)).cast("bigint").alias("columns"),
                  F.array(*[F.lit(c) for c in df.columns]).alias("names"))


def dtype_counts(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Number of columns per Spark type name, read from the schema."""
    meta = spark.createDataFrame([(n, t) for n, t in df.dtypes],
                                 StructType([StructField("column", StringType()), StructField("dtype", StringType())]))
    return meta.groupBy("dtype").agg(F.count(F.lit(1)).cast("bigint").alias("columns"))


def feature_catalog(spark: SparkSession, df: DataFrame, features: list[str]) -> DataFrame:
    """(position, feature, dtype) for the given columns: schema metadata only."""
    dtypes = dict(df.dtypes)
    return spark.createDataFrame([(i, f, dtypes[f]) for i, f in enumerate(features)],
                                 "position bigint, feature string, dtype string")


def integer_value_counts(df: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, value bigint, cnt)`` over the integer features.

    Integers keep their exact value; nulls are skipped. The map-side partial
    aggregate makes the shuffle proportional to distinct values, not rows.
    """
    dtypes = dict(df.dtypes)
    ints = [f for f in features if dtypes[f] in ("bigint", "int", "smallint", "tinyint")]
    if not ints:
        return df.sparkSession.createDataFrame([], "feature string, value bigint, cnt bigint")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("bigint").alias("value"))
                                          for f in ints])).alias("x")).select("x.*")
    return long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("cnt"))


def double_values(df: DataFrame, features: list[str]) -> DataFrame:
    """Long ``(feature, value double)`` over the given columns, NULL and NaN skipped."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                  nan_to_null(col(f).cast(DoubleType())).alias("value"))
                                         for f in features])).alias("x")).select("x.*")
    return long.where(F.col("value").isNotNull())


def distinct_counts(spark: SparkSession, df: DataFrame, features: list[str]) -> DataFrame:
    """Exact number of distinct non-null, non-NaN values per feature.

    Integers and doubles have columns of their own, so that large integers are
    compared exactly in a single scan. Two grouping steps, no single-task set.
    """
    dtypes = dict(df.dtypes)

    def cell(feature: str) -> Column:
        whole = dtypes[feature] in ("bigint", "int", "smallint", "tinyint")
        nothing = F.lit(None)
        return F.struct(F.lit(feature).alias("feature"), (col(feature) if whole else nothing).cast("bigint").alias("whole"),
                        nan_to_null((nothing if whole else col(feature)).cast("double")).alias("real"))

    cells = df.select(F.explode(F.array(*map(cell, features))).alias("x")).select("x.*")
    values = cells.where("whole is not null or real is not null").groupBy("feature", "whole", "real").agg(F.lit(1).alias("one"))
    counts = values.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct"))
    return (feature_catalog(spark, df, features).join(F.broadcast(counts), "feature", "left")
            .select("position", "feature", "dtype",
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"))
            .orderBy("position"))


def detect_categoricals(spark: SparkSession, df: DataFrame, features: list[str],
                        max_distinct: int = 50) -> DataFrame:
    """A feature is categorical when its type is integer and it has at most
    ``max_distinct`` distinct values; floating columns never qualify."""
    d = distinct_counts(spark, df, features)
    return d.select("position", "feature", "distinct",
                    ((F.col("dtype") == "bigint") & (F.col("distinct") <= max_distinct)).alias("is_categorical"))


def categorical_names(spark: SparkSession, df: DataFrame, features: list[str], max_distinct: int = 50) -> list[str]:
    """Names of the categorical features (at most one per column reaches the driver)."""
    rows = detect_categoricals(spark, df, features, max_distinct).where("is_categorical").select("feature").collect()
    return [r["feature"] for r in rows]


def category_options(spark: SparkSession, df: DataFrame, features: list[str],
                     categoricals: list[str] | None = None, max_distinct: int = 50) -> DataFrame:
    """Ascending distinct values of each categorical feature.

    The categorical test runs first, so no list ever exceeds ``max_distinct``.
    """
    if categoricals is None:
        categoricals = categorical_names(spark, df, features, max_distinct)
    cat = feature_catalog(spark, df, features).where(F.col("feature").isin(*categoricals)) if categoricals else None
    if cat is None:
        return spark.createDataFrame([], "position bigint, feature string, options array<bigint>")
    vals = integer_value_counts(df.select(*[col(c) for c in categoricals]), categoricals)
    opts = vals.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("options"))
    return cat.join(F.broadcast(opts), "feature", "left").select(
        "position", "feature", F.coalesce(F.col("options"), F.array().cast("array<bigint>")).alias("options"))


def category_modes(df: DataFrame, categoricals: list[str]) -> DataFrame:
    """Most frequent non-null value of each categorical; smallest on a tie."""
    vals = integer_value_counts(df, categoricals)
    w = Window.partitionBy("feature").orderBy(F.col("cnt").desc(), F.col("value").asc())
    return (vals.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("feature", F.col("value").cast("double").alias("default_value")))


def exact_medians(df: DataFrame, features: list[str], margin: float = 0.001) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) of each
    feature's non-null, non-NaN values; NULL when it has none.

    A sketch first finds the range of values whose ranks lie within ``margin``
    of the middle. Values below it are only counted, those above it left out,
    and the few inside are ranked by running counts, so that no task holds all
    values of a feature. The sketch is ten times as accurate as ``margin``.
    """
    values = double_values(df, features)
    ends = F.percentile_approx("value", F.array(F.lit(0.5 - margin), F.lit(0.5 + margin)), int(10 / margin))
    ranges = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), ends.alias("ends"))
    inside = F.when(F.col("value") >= F.col("ends")[0], F.col("value"))
    counts = values.join(F.broadcast(ranges), "feature").where(F.col("value") <= F.col("ends")[1]).groupBy(
        "feature", "n", inside.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first()))
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    medians = counts.withColumn("upto", upto).groupBy("feature").agg(
        ((F.min(F.when(F.col("upto") >= lower, F.col("value"))) + F.min(F.when(F.col("upto") >= upper, F.col("value")))) / 2).alias("median"))
    allf = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return allf.join(medians, "feature", "left")


def approx_medians(df: DataFrame, features: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per feature: exact non-null, non-NaN count and an approximate median
    whose rank is within ``n / accuracy`` of the middle (one pass, bounded
    sketches merged across tasks)."""
    vals = double_values(df, features)
    spark = df.sparkSession
    agg = vals.groupBy("feature").agg(F.count(F.lit(1)).cast("bigint").alias("non_null"),
                                       F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
    allf = spark.createDataFrame([(f,) for f in features], "feature string")
    return allf.join(F.broadcast(agg), "feature", "left").select(
        "feature", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"), "approx_median")

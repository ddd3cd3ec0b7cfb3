"""How far the values of features have moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import col, nan_to_null


def distribution_shift(first: DataFrame, second: DataFrame, features: dict[str, bool], ranges: int = 100) -> DataFrame:
    """Per feature: the share of missing values in either table, and ``shift``
    between the others, from 0 (same distribution) to 1 (nothing in common).

    ``features`` maps column names to whether their values are categories.
    Shift is the total variation distance for categories and the
    Kolmogorov-Smirnov distance for numbers. NaN counts as missing. Shares of
    an empty table are null, and so is the shift of a feature that has no value
    in one of the tables.

    Rows are counted per value before the shuffle. Running sums start anew in
    each of ``ranges`` ranges of a feature's values, after what lies below it,
    so no task has to order all values of a feature.
    """
    def values(df: DataFrame, own: int) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(name).alias("feature"), nan_to_null(col(name).cast("double")).alias("value")) for name in features))
        return df.select(F.explode(cells).alias("cell")).select("cell.*", F.lit(own).alias("own"))

    counts = values(first, 1).unionByName(values(second, 0)).groupBy("feature", "value").agg(
        F.sum("own").alias("a"), F.sum(1 - F.col("own")).alias("b"))
    # One row per feature: as small as the list of features.
    present = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *(F.sum(n).alias(f"{n}_rows") for n in "ab"), *(F.sum(F.when(present, F.col(n)).otherwise(0)).alias(f"{n}_values") for n in "ab"),
        F.percentile_approx("value", F.lit([i / ranges for i in range(1, ranges)])).alias("cuts"))
    placed = counts.where(present).join(F.broadcast(totals.select("feature", "cuts")), "feature").withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    lower = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = placed.groupBy("feature", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "range", *(F.coalesce(F.sum(n).over(lower), F.lit(0)).alias(f"{n}_below") for n in "ab"))
    upto = Window.partitionBy("feature", "range").orderBy("value")
    summed = placed.withColumns({f"{n}_upto": F.sum(n).over(upto) for n in "ab"}).join(below, ["feature", "range"]).join(
        F.broadcast(totals.drop("cuts")), "feature")

    def gap(a: str, b: str):
        return F.abs(F.try_divide(F.expr(a), F.col("a_values")) - F.try_divide(F.expr(b), F.col("b_values")))

    gaps = summed.groupBy("feature").agg((F.sum(gap("a", "b")) / 2).alias("between_categories"),
                                         F.max(gap("a_upto + a_below", "b_upto + b_below")).alias("between_numbers"))
    kinds = first.sparkSession.createDataFrame(list(features.items()), "feature string, is_categorical boolean")
    return kinds.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *(F.try_divide(F.col(f"{n}_rows") - F.col(f"{n}_values"), F.col(f"{n}_rows")).alias(f"{name}_missing") for n, name in (("a", "first"), ("b", "second"))),
        F.when(F.col("is_categorical"), F.col("between_categories")).otherwise(F.col("between_numbers")).alias("shift"))

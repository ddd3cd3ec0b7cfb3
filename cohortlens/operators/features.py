"""Feature recipe, label coding and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortlens.functions.columns import clip, col, nan_to_null, safe_ratio
from cohortlens.schema import CLASS_NAMES, STUDENT_SPEC, TARGET, FeatureSpec


def cast_flag(c: Column, name: str, strict: bool = True) -> Column:
    """Integer flag. Fractions truncate and booleans become 0/1; in strict
    mode a missing flag stops the job, as training cannot use it."""
    v = c.cast("double").cast("bigint")
    if strict:
        return F.when(c.isNull(), F.raise_error(F.lit(f"missing value in flag {name}"))
                      ).otherwise(v).cast("bigint")
    return v


def engineered_columns(df: DataFrame, spec: FeatureSpec = STUDENT_SPEC,
                       strict_flags: bool = True) -> dict[str, Column]:
    """Derived columns of the recipe by output name."""
    out: dict[str, Column] = {}
    for name, num, den in spec.ratios:
        out[name] = clip(safe_ratio(col(num), col(den)))
    for name, later, earlier in spec.deltas:
        out[name] = (col(later) - col(earlier)).cast("bigint")
    return out


def engineer_features(df: DataFrame, spec: FeatureSpec = STUDENT_SPEC,
                      keep_before: list[str] | None = None, keep_after: list[str] | None = None,
                      strict_flags: bool = True) -> DataFrame:
    """Apply the feature recipe in one projection.

    The kept raw columns stay in table order (flags integer-cast), the derived
    columns follow in ``spec.outputs`` order and the consumed inputs are
    dropped. ``keep_before``/``keep_after`` are carried through unchanged
    (for example the key and the label). Flags absent from ``df`` are skipped.
    """
    keep_before = keep_before or []
    keep_after = keep_after or []
    carried = set(keep_before) | set(keep_after)
    derived = engineered_columns(df, spec, strict_flags)
    cols: list[Column] = [col(c) for c in keep_before]
    for c in df.columns:
        if c in carried or c in spec.dropped or c in derived:
            continue
        if c in spec.flags:
            cols.append(cast_flag(col(c), c, strict_flags).alias(c))
        else:
            cols.append(col(c))
    cols += [derived[n].alias(n) for n in spec.outputs]
    cols += [col(c) for c in keep_after]
    return df.select(*cols)


def label_encode(df: DataFrame, target: str = TARGET, classes: list[str] = CLASS_NAMES,
                 label: str = "label") -> tuple[DataFrame, DataFrame]:
    """Fixed label map (class name -> its index). Returns (encoded, rejected):
    a missing or unknown label, other case or spaces included, is rejected."""
    code = F.lit(None).cast("bigint")
    for i, name in reversed(list(enumerate(classes))):
        code = F.when(F.col(target) == F.lit(name), F.lit(i)).otherwise(code)
    tagged = df.withColumn(label, code.cast("bigint"))
    return tagged.where(F.col(label).isNotNull()), tagged.where(F.col(label).isNull()).drop(label)


def drop_columns(df: DataFrame, names: list[str], strict: bool = True) -> DataFrame:
    """``df`` without the named columns; names match exactly, case included.

    In strict mode absent names are an error that lists them all.
    """
    absent = [name for name in names if name not in df.columns]
    if strict and absent:
        raise ValueError(f"columns to drop are missing: {absent}")
    return df.select(*(col(name) for name in df.columns if name not in names))


def label_index(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Codes learned from the sorted distinct labels, with row counts.

    Spark orders strings by UTF-8 bytes, which is Unicode code point order.
    Rows are counted first, so the ranking window sees one row per label.
    """
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col(target))
    return counts.select(target, (F.row_number().over(w) - 1).cast("bigint").alias("code"), "rows")


def label_decode(index: Column, classes: list[str]) -> Column:
    """Class index back to its name."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), (index + 1).cast("int"))


def feature_vector(columns: list[str]) -> Column:
    """Ordered ``array<double>`` of the features; NULL or NaN becomes a NULL element."""
    return F.array(*[nan_to_null(col(c).cast(DoubleType())) for c in columns])

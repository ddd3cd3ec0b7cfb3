"""Classification metrics from (actual, predicted) class columns.

Everything is derived from the confusion counts, a table of at most
classes x classes rows: one aggregate turns them into a single row of sums, and
every share and average is an expression over that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def _total(condition: Column) -> Column:
    """The records of the confusion counts that meet a condition."""
    return F.coalesce(F.sum(F.when(condition, F.col("records"))), F.lit(0)).cast("bigint")


def confusion_counts(df: DataFrame, actual: str, predicted: str, classes: list[str]) -> DataFrame:
    """Every (actual, predicted) pair of class names with its row count,
    zero counts included."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("records"))
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                      _total((F.col("actual") == a) & (F.col("predicted") == p)).alias("records"))
             for a in classes for p in classes]
    return counts.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def _scores(confusion: DataFrame, classes: list[str]) -> DataFrame:
    """One row: ``classes``, an array of (idx, label, precision, recall, f1, support), ``accuracy`` and ``records``."""
    hits = (F.col("actual") == F.col("predicted"))
    sums = confusion.agg(_total(hits).alias("correct"), _total(F.lit(True)).alias("records"), *(
        total for i, k in enumerate(classes) for total in (
            _total(hits & (F.col("actual") == k)).alias(f"hits_{i}"), _total(F.col("actual") == k).alias(f"support_{i}"),
            _total(F.col("predicted") == k).alias(f"predicted_{i}"))))
    shares = sums.select("*", *(
        share for i in range(len(classes)) for share in (
            _div(F.col(f"hits_{i}"), F.col(f"predicted_{i}")).alias(f"precision_{i}"),
            _div(F.col(f"hits_{i}"), F.col(f"support_{i}")).alias(f"recall_{i}"))))

    def of_class(i: int, label: str) -> Column:
        precision, recall = F.col(f"precision_{i}"), F.col(f"recall_{i}")
        return F.struct(F.lit(i).alias("idx"), F.lit(label).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        _div(2 * precision * recall, precision + recall).alias("f1"), F.col(f"support_{i}").alias("support"))

    return shares.select(F.array(*(of_class(i, k) for i, k in enumerate(classes))).alias("classes"),
                         _div(F.col("correct"), F.col("records")).alias("accuracy"), "records")


def _averages(n_classes: int) -> dict[str, Column]:
    """Macro and support-weighted averages over the ``classes`` of a row of scores."""
    own = [F.col("classes")[i] for i in range(n_classes)]
    out = {f"macro_{name}": sum((c[name] for c in own), F.lit(0.0)) / n_classes for name in ("precision", "recall", "f1")}
    return out | {f"weighted_{name}": _div(sum((c[name] * c["support"] for c in own), F.lit(0.0)), F.col("records"))
                  for name in ("precision", "recall", "f1")}


def classification_report(confusion: DataFrame, classes: list[str]) -> DataFrame:
    """Per class: precision, recall, F1 (each 0 on a zero denominator) and support."""
    return _scores(confusion, classes).select(F.inline("classes"))


def classification_summary(confusion: DataFrame, classes: list[str]) -> DataFrame:
    """One row: accuracy, macro and support-weighted precision/recall/F1, records."""
    averages = (value.alias(name) for name, value in _averages(len(classes)).items())
    return _scores(confusion, classes).select("accuracy", *averages, "records")


def report_with_averages(confusion: DataFrame, classes: list[str], accuracy_row: bool = True) -> DataFrame:
    """Per-class rows, then optionally 'accuracy' (F1 = accuracy, support =
    all rows), then 'macro avg' and 'weighted avg' (support = all rows)."""
    average, k = _averages(len(classes)), len(classes)

    def row(idx: int, label: str, precision: Column, recall: Column, f1: Column) -> Column:
        return F.struct(F.lit(idx).alias("idx"), F.lit(label).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), F.col("records").alias("support"))

    nothing = F.lit(None).cast("double")
    extra = [row(k, "accuracy", nothing, nothing, F.col("accuracy"))] * accuracy_row
    extra += [row(k + 1 + i, f"{kind} avg", *(average[f"{kind}_{name}"] for name in ("precision", "recall", "f1")))
              for i, kind in enumerate(("macro", "weighted"))]
    return _scores(confusion, classes).select(F.inline(F.concat("classes", F.array(*extra)))).drop("idx")


def log_loss(df: DataFrame, label_index: str, probs: str, eps: float = 1e-15) -> DataFrame:
    """Mean of -ln(p of the true class), p floored at ``eps``; a NULL
    probability stops the job."""
    p = F.element_at(F.col(probs), (F.col(label_index) + 1).cast("int"))
    guarded = F.when(p.isNull(), F.raise_error(F.lit("null probability"))).otherwise(p)
    return df.agg(F.avg(-F.log(F.greatest(guarded, F.lit(eps)))).alias("log_loss"),
                  F.count(F.lit(1)).cast("bigint").alias("records"))

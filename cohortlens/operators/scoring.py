"""Batch scoring with a tree ensemble: probabilities, labels, risk flags and
per-record rankings. All of it is row-local: no join and no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import argmax_index, col
from cohortlens.operators.ensemble import TreeEnsemble, predict_proba
from cohortlens.operators.features import label_decode

OUTCOME = "PredictedOutcome"
RISK_FLAG = "DropoutRiskFlag"


def prob_column(class_name: str) -> str:
    return f"P({class_name})"


def predict_label(df: DataFrame, model: TreeEnsemble, probs: str = "probs") -> DataFrame:
    """Append probabilities (``probs``), ``class_index`` (largest probability,
    the lowest index on ties) and ``PredictedOutcome``."""
    scored = df if probs in df.columns else predict_proba(df, model, probs)
    return (scored.withColumn("class_index", argmax_index(F.col(probs)))
            .withColumn(OUTCOME, label_decode(F.col("class_index"), model.class_names)))


def risk_flag(prob: str, threshold: float = 0.60):
    """True when the probability is at least ``threshold`` (0 to 1)."""
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie between 0 and 1")
    return F.col(prob) >= F.lit(float(threshold))


def score_batch(df: DataFrame, model: TreeEnsemble, threshold: float = 0.60,
                risk_class: str = "Dropout", keep: list[str] | None = None) -> DataFrame:
    """Every input column (or ``keep``), then PredictedOutcome, one
    ``P(<class>)`` column per class and the risk flag of ``risk_class``.

    Probability columns are named from the model's class list, not from
    fixed positions.
    """
    keep = keep if keep is not None else df.columns
    lab = predict_label(df, model, "_probs")
    probs = [F.element_at(F.col("_probs"), i + 1).alias(prob_column(c)) for i, c in enumerate(model.class_names)]
    out = lab.select(*[col(c) for c in keep], F.col(OUTCOME), *probs)
    return out.withColumn(RISK_FLAG, risk_flag(prob_column(risk_class), threshold))


def rank_probabilities(df: DataFrame, model: TreeEnsemble, key: str) -> DataFrame:
    """Per record, one row per class by descending probability (ties by class
    index). The ordering is an in-row array sort, so no window or shuffle."""
    scored = predict_proba(df.select(key, *model.columns), model, "_probs")
    names = F.array(*[F.lit(c) for c in model.class_names])
    items = F.transform(F.col("_probs"), lambda p, i: F.struct(
        (-p).alias("neg"), i.alias("idx"), F.element_at(names, i + 1).alias("class_name"), p.alias("probability")))
    ordered = scored.select(key, F.sort_array(items).alias("_s"))
    return ordered.select(key, F.posexplode("_s").alias("pos", "x")).select(
        key, (F.col("pos") + 1).cast("bigint").alias("rank"), "x.class_name", "x.probability")


def prediction_summary(scored: DataFrame, count_name: str = "records") -> DataFrame:
    """Rows per predicted outcome and how many carry the risk flag."""
    return scored.groupBy(OUTCOME).agg(F.count(F.lit(1)).cast("bigint").alias(count_name),
                                       F.count_if(F.col(RISK_FLAG)).cast("bigint").alias("flagged"))

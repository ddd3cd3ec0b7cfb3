"""Jobs for the standardized, class-balanced logistic baseline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import col, is_missing
from cohortlens.operators import linear, metrics, sampling
from cohortlens.operators.features import label_decode, label_encode
from cohortlens.plans.common import FEATURES, labelled_features
from cohortlens.schema import CLASS_NAMES, RECORD_KEY, TARGET, feature_type
from cohortlens.session import stable_output_dir


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model feature of the labelled records, standardized with its own
    mean and population deviation."""
    return linear.standard_scale(labelled_features(spark, data_dir), FEATURES, keep=[RECORD_KEY])


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weight per class of the labelled records."""
    return linear.balanced_weights(labelled_features(spark, data_dir), TARGET)


def _complete(df: DataFrame) -> DataFrame:
    """Rows with every feature present (no NULL, no NaN)."""
    bad = reduce(lambda a, b: a | b, [is_missing(col(c), feature_type(c) == "double") for c in FEATURES])
    return df.where(~bad)


def _coefficients(spark: SparkSession, model, features: list[str]) -> DataFrame:
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    rows = []
    for i, name in enumerate(CLASS_NAMES):
        rows += [(name, f, float(w[i, j])) for j, f in enumerate(features)]
        rows.append((name, "(intercept)", float(b[i])))
    return spark.createDataFrame(rows, "class_name string, feature string, coefficient double")


def logistic_fit(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of the balanced, standardized, L2-penalized multinomial
    logistic regression fitted on all complete labelled records."""
    df, _ = label_encode(_complete(labelled_features(spark, data_dir)))
    df = df.persist()
    scaled = linear.standard_scale(df, FEATURES, keep=["label"])
    weighted = linear.with_balanced_weight(scaled, "label")
    model = linear.logistic_fit(weighted, FEATURES, "label", "weight", C=C)
    df.unpersist()
    return _coefficients(spark, model, FEATURES)


def train_evaluate_logistic(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42,
                            out_dir: str | None = None) -> DataFrame:
    """Fit the baseline on the training split (statistics and weights from
    training rows only) and report per-class and averaged precision, recall
    and F1 on the test split. The test confusion matrix is written to
    ``out_dir``."""
    out_dir = out_dir or stable_output_dir(spark, "train_evaluate_logistic", data_dir)
    df, _ = label_encode(_complete(labelled_features(spark, data_dir)))
    df = df.persist()   # the split counts its rows before it deals them out
    split = sampling.stratified_split(df, TARGET, RECORD_KEY, test_size, seed).persist()
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    stats = linear.scaling_stats(train, FEATURES)
    weighted = linear.with_balanced_weight(linear.standard_scale(train, FEATURES, stats, keep=["label"]), "label")
    model = linear.logistic_fit(weighted, FEATURES, "label", "weight")
    scored = linear.logistic_predict(linear.standard_scale(test, FEATURES, stats, keep=[TARGET]), model, FEATURES)
    pred = scored.withColumn("predicted", label_decode(F.col("prediction"), CLASS_NAMES))
    metrics.confusion_counts(pred, TARGET, "predicted", CLASS_NAMES).write.mode("overwrite").parquet(
        f"{out_dir}/confusion_matrix")
    split.unpersist()
    df.unpersist()
    conf = spark.read.parquet(f"{out_dir}/confusion_matrix")
    return metrics.report_with_averages(conf, CLASS_NAMES, accuracy_row=False)

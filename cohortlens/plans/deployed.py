"""Jobs that score, evaluate and summarise with the deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import metrics, scoring
from cohortlens.operators.ensemble import TreeEnsemble, load_ensemble, predict_proba
from cohortlens.operators.features import label_encode
from cohortlens.plans.common import labelled_features, scorable_features
from cohortlens.schema import RECORD_KEY, TARGET
from cohortlens.sources.tables import read_table

MODEL_TABLES = ("model_trees", "model_features", "outcome_classes")


def deployed_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """The deployed model from its node, feature and class tables."""
    t, f, c = (read_table(spark, data_dir, n) for n in MODEL_TABLES)
    return load_ensemble(t, f, c)


def _labelled_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TreeEnsemble]:
    model = deployed_model(spark, data_dir)
    df = labelled_features(spark, data_dir).select(RECORD_KEY, TARGET, *model.columns)
    return scoring.predict_label(df, model), model


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of every scorable record."""
    model = deployed_model(spark, data_dir)
    df = scorable_features(spark, data_dir).select(RECORD_KEY, *model.columns)
    return scoring.predict_label(df, model).select(RECORD_KEY, "class_index", scoring.OUTCOME)


def rank_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorable record's classes by descending probability."""
    model = deployed_model(spark, data_dir)
    return scoring.rank_probabilities(scorable_features(spark, data_dir), model, RECORD_KEY)


def score_batch(spark: SparkSession, data_dir: str, threshold: float = 0.60) -> DataFrame:
    """Scorable records with outcome, class probabilities and the risk flag."""
    model = deployed_model(spark, data_dir)
    return scoring.score_batch(scorable_features(spark, data_dir), model, threshold)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable records per predicted outcome, and how many are flagged."""
    return scoring.prediction_summary(score_batch(spark, data_dir))


def course_risk_summary(spark: SparkSession, data_dir: str, threshold: float = 0.60) -> DataFrame:
    """Per course: students, flagged, flagged share and mean P(Dropout).

    A large course is one hot key; the map-side partial aggregate folds it
    before the shuffle, so no task receives its rows.
    """
    model = deployed_model(spark, data_dir)
    df = scorable_features(spark, data_dir).select("course", *[c for c in model.columns if c != "course"])
    scored = scoring.score_batch(df, model, threshold, keep=["course"])
    p = scoring.prob_column("Dropout")
    return scored.groupBy("course").agg(
        F.count(F.lit(1)).cast("bigint").alias("students"),
        F.count_if(F.col(scoring.RISK_FLAG)).cast("bigint").alias("flagged"),
        F.avg(F.col(f"`{p}`")).alias("mean_p_dropout"),
    ).select("course", "students", "flagged", (F.col("flagged") / F.col("students")).alias("flagged_share"),
             "mean_p_dropout")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled records by actual and predicted class, all pairs included."""
    pred, model = _labelled_predictions(spark, data_dir)
    return metrics.confusion_counts(pred, TARGET, scoring.OUTCOME, model.class_names)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on labelled records."""
    pred, model = _labelled_predictions(spark, data_dir)
    conf = metrics.confusion_counts(pred, TARGET, scoring.OUTCOME, model.class_names)
    return metrics.classification_report(conf, model.class_names).orderBy("idx").drop("idx")


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro and weighted averages on labelled records."""
    pred, model = _labelled_predictions(spark, data_dir)
    conf = metrics.confusion_counts(pred, TARGET, scoring.OUTCOME, model.class_names)
    return metrics.classification_summary(conf, model.class_names)


def evaluate_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class rows, then accuracy, macro avg and weighted avg."""
    pred, model = _labelled_predictions(spark, data_dir)
    conf = metrics.confusion_counts(pred, TARGET, scoring.OUTCOME, model.class_names)
    return metrics.report_with_averages(conf, model.class_names, accuracy_row=True)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of each labelled record's true class."""
    model = deployed_model(spark, data_dir)
    df, _ = label_encode(labelled_features(spark, data_dir).select(RECORD_KEY, TARGET, *model.columns),
                         classes=model.class_names)
    return metrics.log_loss(predict_proba(df, model, "_probs"), "label", "_probs")


# DuckDB text of the mean split gain ranking over the node table view.
GAIN_IMPORTANCE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY importance DESC, feature COLLATE "C")::BIGINT AS rank, feature, importance
  FROM (SELECT feature, avg(gain) AS importance FROM (SELECT DISTINCT * FROM model_trees)
        WHERE feature IS NOT NULL AND leaf IS NULL GROUP BY feature))
WHERE rank <= 15
"""


def gain_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Features by mean split gain over all trees, unnormalized, top ``top``."""
    trees = read_table(spark, data_dir, "model_trees").dropDuplicates(["tree", "node"])
    return importance_from_nodes(trees, top)


def importance_from_nodes(trees: DataFrame, top: int = 15) -> DataFrame:
    """Mean gain per split feature of a node table; unused features are absent."""
    agg = trees.where(F.col("feature").isNotNull() & F.col("leaf").isNull()).groupBy("feature").agg(
        F.avg("gain").alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (agg.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
            .select("rank", "feature", "importance"))

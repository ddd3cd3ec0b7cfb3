"""Jobs that turn the deployed model's dropout risk into lists and reports to act on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import explain, risk
from cohortlens.operators.records import flags_present
from cohortlens.plans.common import delivered, engineered, labelled_features, scorable_features
from cohortlens.plans.deployed import deployed_model
from cohortlens.schema import RECORD_KEY, RECORD_VERSION, TARGET, clean_name

THRESHOLD = 0.60
#: Attributes by which students may be treated differently.
ATTRIBUTES = ["gender", "age_at_enrollment", "marital_status", "nacionality", "international", "displaced", "educational_special_needs"]


def risk_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each risk threshold would flag among labelled records, and how many real dropouts it catches."""
    scored = risk.with_probability(labelled_features(spark, data_dir), deployed_model(spark, data_dir))
    return risk.threshold_report(scored, F.col(TARGET) == "Dropout").withColumnRenamed("positives_flagged", "dropouts_flagged")


def flag_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group of students, how many real dropouts the flag catches and how often it is wrong."""
    scored = risk.with_probability(labelled_features(spark, data_dir), deployed_model(spark, data_dir))
    return risk.group_report(scored, ATTRIBUTES, F.col(TARGET) == "Dropout", THRESHOLD).withColumnRenamed("positives", "dropouts")


def early_intervention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of unknown outcome at high risk, ranked within their course, with what drives the risk.

    Only flagged records are explained.
    """
    model = deployed_model(spark, data_dir)
    open_records = scorable_features(spark, data_dir).where(F.col(TARGET).isNull())
    flagged = risk.with_probability(open_records, model).where(F.col("p") >= THRESHOLD)
    rows = explain.explain_rows(flagged.select(RECORD_KEY, *model.columns), model, RECORD_KEY)
    told = explain.explain_predictions(rows, model, RECORD_KEY, [clean_name(f) for f in model.features])
    causes = F.transform(F.filter(F.arrays_zip("reasons", "contributions"), lambda own: own["contributions"] > 0), lambda own: own["reasons"])
    ranked = risk.rank_in_groups(flagged.select(RECORD_KEY, "course", "p"), "course", RECORD_KEY)
    return ranked.join(told.select(RECORD_KEY, causes.alias("reasons")), RECORD_KEY).select(
        RECORD_KEY, "course", "rank", F.col("p").alias("p_dropout"), "reasons")


def risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose high-risk flag changed with the latest revision of their record."""
    by_age = Window.partitionBy(RECORD_KEY).orderBy(F.desc(RECORD_VERSION))
    # Copies of a version follow each other; the first stands for all.
    versions = delivered(spark, data_dir).withColumn("age", F.dense_rank().over(by_age)).withColumn(
        "_copy", F.lag(RECORD_VERSION).over(by_age).eqNullSafe(F.col(RECORD_VERSION))).where("age <= 2 and not _copy")
    complete = engineered(versions.where(flags_present()), [RECORD_VERSION, "age"])
    changed = risk.flag_changes(risk.with_probability(complete, deployed_model(spark, data_dir)), RECORD_KEY, RECORD_VERSION, THRESHOLD)
    return changed.select(RECORD_KEY, f"previous_{RECORD_VERSION}", RECORD_VERSION, F.col("previous_p").alias("previous_p_dropout"),
                          F.col("p").alias("p_dropout"), "change")


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many students of each intake were at high risk at every month's end, judged by what was known then."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(RECORD_VERSION) / 86400).cast("int"))
    records = delivered(spark, data_dir).withColumn("month", F.trunc(day, "month"))
    # The last version of a month stands until the month of the next one.
    following = F.lead("month").over(Window.partitionBy(RECORD_KEY).orderBy(RECORD_VERSION))
    versions = records.withColumn("until", following).where("until is null or until > month")
    complete = engineered(versions.where(flags_present()), ["intake_year", "month", "until"])
    scored = risk.with_probability(complete, deployed_model(spark, data_dir))
    history = risk.monthly_history(scored, "intake_year", F.col("p") >= THRESHOLD, records.agg(F.max("month")).first()[0])
    return history.select("month", "intake_year", F.col("records").alias("students"), "flagged", (F.col("flagged") / F.col("records")).alias("flagged_share"))


def support_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each student at high risk, the fewest changes in debt, fees and scholarship that would end the flag."""
    model = deployed_model(spark, data_dir)
    plans = risk.support_plans(risk.with_probability(scorable_features(spark, data_dir), model), model, RECORD_KEY, THRESHOLD)
    return plans.select(RECORD_KEY, F.col("p").alias("p_dropout"), "changes", F.col("new_p").alias("new_p_dropout"))

"""Jobs that save and load model bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import clean_name
from cohortlens.sources.bundle import load_bundle, save_bundle
from cohortlens.session import new_output_dir
from cohortlens.sources.tables import read_table


def save_deployed_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Save the deployed model's node, feature and class tables as a bundle;
    returns the bundle path (a fresh folder unless ``out_dir`` is given)."""
    out_dir = out_dir or new_output_dir(spark, "model_bundle")
    save_bundle(out_dir, read_table(spark, data_dir, "model_trees"), read_table(spark, data_dir, "model_features"),
                read_table(spark, data_dir, "outcome_classes"), {"source": "deployed"})
    return out_dir


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed model as a bundle and return its node table as read
    back from the bundle."""
    return load_bundle(spark, save_deployed_bundle(spark, data_dir)).nodes


def load_model_bundle(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Per feature position of a saved bundle: stored and cleaned name,
    categorical flag, options, default and the class names by index."""
    bundle_dir = bundle_dir or save_deployed_bundle(spark, data_dir)
    b = load_bundle(spark, bundle_dir)
    names = (b.classes.select(F.sort_array(F.collect_list(F.struct("class_index", "class_name"))).alias("c"))
             .select(F.transform("c", lambda x: x["class_name"]).alias("class_names")))
    return b.features.join(F.broadcast(names)).select(
        "position", "feature", clean_name(F.col("feature")).alias("clean_name"), "is_categorical", "options",
        "default_value", "class_names")

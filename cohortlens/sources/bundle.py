"""Model bundles: the node table, the feature table and the class map of a
model, stored as Parquet tables beside a JSON manifest that names them.

Everything is written and read through Spark, so a bundle can live on any
file system the cluster reads.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ensemble import NODE_COLUMNS

BUNDLE_FORMAT = "cohortlens-model-bundle"
BUNDLE_VERSION = 1
FEATURE_COLUMNS = ["position", "feature", "is_categorical", "options", "default_value"]


@dataclass
class Bundle:
    nodes: DataFrame
    features: DataFrame
    classes: DataFrame
    manifest: dict


def save_bundle(path: str, nodes: DataFrame, features: DataFrame, classes: DataFrame,
                extra: dict | None = None) -> dict:
    """Write the three tables and then the manifest (last, so a bundle with
    a manifest is complete). Values are written unchanged."""
    spark = nodes.sparkSession
    path = path.rstrip("/")
    nodes.select(*NODE_COLUMNS).write.mode("overwrite").parquet(f"{path}/nodes")
    feats = features
    for c, t in (("is_categorical", "boolean"), ("options", "array<bigint>"), ("default_value", "double")):
        if c not in feats.columns:
            feats = feats.withColumn(c, F.lit(None).cast(t))
    feats.select(*FEATURE_COLUMNS).write.mode("overwrite").parquet(f"{path}/features")
    classes.select("class_index", "class_name").write.mode("overwrite").parquet(f"{path}/classes")
    manifest = {"format": BUNDLE_FORMAT, "version": BUNDLE_VERSION,
                "tables": {"nodes": "nodes", "features": "features", "classes": "classes"}, **(extra or {})}
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/manifest")
    return manifest


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle. The node table, feature list and class map are
    required; feature metadata that is absent loads as empty options, not
    categorical and a NULL default."""
    path = path.rstrip("/")
    try:
        text = spark.read.text(f"{path}/manifest").collect()
    except Exception as exc:
        raise FileNotFoundError(f"no bundle manifest under {path}") from exc
    if not text:
        raise ValueError(f"empty bundle manifest under {path}")
    manifest = json.loads(text[0][0])
    if manifest.get("format") != BUNDLE_FORMAT:
        raise ValueError(f"not a model bundle: {path}")
    tables = manifest.get("tables", {})
    for name in ("nodes", "features", "classes"):
        if name not in tables:
            raise ValueError(f"bundle manifest lacks the {name} table")
    read = {}
    for name in ("nodes", "features", "classes"):
        try:
            read[name] = spark.read.parquet(f"{path}/{tables[name]}")
        except Exception as exc:
            raise FileNotFoundError(f"bundle table {name} is missing under {path}") from exc
    feats = read["features"]
    if "position" not in feats.columns or "feature" not in feats.columns:
        raise ValueError("bundle feature table needs position and feature")
    defaults = {"is_categorical": F.lit(False), "options": F.array().cast("array<bigint>"),
                "default_value": F.lit(None).cast("double")}
    cols = [F.col("position").cast("bigint").alias("position"), F.col("feature")]
    for c, d in defaults.items():
        if c in feats.columns:
            fill = F.coalesce(F.col(c), d) if c != "default_value" else F.col(c)
            cols.append(fill.alias(c))
        else:
            cols.append(d.alias(c))
    return Bundle(read["nodes"], feats.select(*cols), read["classes"], manifest)

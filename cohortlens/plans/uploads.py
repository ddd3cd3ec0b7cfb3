"""Jobs over uploaded CSV files: describe, check, parse, score and write back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import scoring
from cohortlens.operators.drift import distribution_shift
from cohortlens.operators.ensemble import TreeEnsemble
from cohortlens.operators.features import engineer_features
from cohortlens.plans.common import labelled_features
from cohortlens.plans.deployed import deployed_model
from cohortlens.schema import ENGINEERED, RAW_SEMESTER_COUNTS, STORED_COLUMNS, clean_name
from cohortlens.session import stable_output_dir, stored
from cohortlens.sources import uploads as up
from cohortlens.sources.tables import read_table

UPLOADS_TABLE = "upload_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS_TABLE)


def detect_upload_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: delimiter, cleaned names, data lines, missing columns, accepted."""
    return up.dialects(_lines(spark, data_dir))


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header field of every upload, as written and cleaned."""
    return up.header_names(_lines(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, which of the six semester counts are absent."""
    return up.required_columns(_lines(spark, data_dir))


def parse_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed student rows of accepted uploads. Rejected uploads and lines are
    written with their reason under ``out_dir``."""
    out_dir = out_dir or stable_output_dir(spark, "parse_uploads", data_dir)
    rows, bad_uploads, bad_lines = up.parse(_lines(spark, data_dir))
    bad_uploads.write.mode("overwrite").parquet(f"{out_dir}/rejected_uploads")
    bad_lines.write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    return rows


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and model feature: the header field feeding it, if any.

    Raw features match by cleaned name; the six engineered ones are
    available when all six semester counts are present. The feature list is
    the model's (bounded by the model), carried as literals, so each upload
    row expands in place without a join.
    """
    feats = [r["feature"] for r in read_table(spark, data_dir, "model_features")
             .select("position", "feature").orderBy("position").collect()]
    h = up.headers(_lines(spark, data_dir))
    has_counts = F.size(F.filter(F.array(*[F.lit(c) for c in RAW_SEMESTER_COUNTS]),
                                 lambda c: ~F.array_contains(F.col("columns"), c))) == 0
    pairs = F.transform(F.col("raw_names"), lambda r, i: F.struct(
        r.alias("raw"), F.try_element_at(F.col("columns"), i + 1).alias("clean")))
    items = []
    for i, f in enumerate(feats):
        cf = clean_name(f)
        if cf in ENGINEERED:
            name = F.when(has_counts, F.lit(f))
        else:
            hits = F.filter(pairs, _named(cf))
            name = F.try_element_at(hits, F.lit(1))["raw"]
        items.append(F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(f).alias("feature"),
                              name.alias("input_name")))
    return h.select("upload_id", F.explode(F.array(*items)).alias("x")).select(
        "upload_id", "x.position", "x.feature", "x.input_name", F.col("x.input_name").isNotNull().alias("matched"))


def _named(name: str):
    """Predicate on a (raw, clean) pair: the cleaned name equals ``name``."""
    return lambda pair: pair["clean"] == F.lit(name)


def uploaded_features(lines: DataFrame) -> DataFrame:
    """upload_id, line_no and the model features of every line that parses; missing flags stay missing."""
    return engineer_features(up.accepted_rows(lines).select("upload_id", "line_no", *STORED_COLUMNS),
                             keep_before=["upload_id", "line_no"], strict_flags=False)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how far uploaded students differ from the labelled records."""
    model = deployed_model(spark, data_dir)
    kinds = {clean_name(r["feature"]): bool(r["is_categorical"]) for r in read_table(spark, data_dir, "model_features").collect()}
    shown = [clean_name(f) for f in model.features]

    def named(df: DataFrame) -> DataFrame:
        return df.select(*(F.col(c).alias(f) for c, f in zip(model.columns, shown)))

    shifts = distribution_shift(named(labelled_features(spark, data_dir)), named(uploaded_features(_lines(spark, data_dir))),
                                {f: kinds[f] for f in shown})
    return shifts.withColumnsRenamed({"first_missing": "records_missing", "second_missing": "uploads_missing"})


def score_lines(lines: DataFrame, model: TreeEnsemble, threshold: float = 0.60) -> DataFrame:
    """upload_id, line_no, outcome, class probabilities and risk flag of every
    line that parses. Flags that are missing stay missing and follow the
    trees' missing branches."""
    return scoring.score_batch(uploaded_features(lines), model, threshold, keep=["upload_id", "line_no"])


def score_uploads_batch(spark: SparkSession, data_dir: str, threshold: float = 0.60) -> DataFrame:
    """Score every parsed line of the accepted uploads with the deployed model."""
    return score_lines(_lines(spark, data_dir), deployed_model(spark, data_dir), threshold)


def _csv_field(c):
    """A value as a CSV field: quoted when it holds a comma, quote or line
    break, inner quotes doubled; NULL becomes empty."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.rlike('[,"\\r\\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def scored_csv_lines(lines: DataFrame, model: TreeEnsemble, threshold: float = 0.60) -> DataFrame:
    """CSV text of each accepted upload's scored lines: a header with the
    cleaned input names and the five output columns, then every scored line
    in line order with its input fields (nulls empty) and the outputs."""
    parsed = up.accepted_rows(lines, with_fields=True).select("upload_id", "line_no", "fields", *STORED_COLUMNS)
    carried = ["upload_id", "line_no", "fields"]
    scored = scoring.score_batch(engineer_features(parsed, keep_before=carried, strict_flags=False), model, threshold, keep=carried)
    outs = [scoring.OUTCOME] + [scoring.prob_column(c) for c in model.class_names] + [scoring.RISK_FLAG]
    null_tok = F.transform("fields", lambda v: F.when(v.isin(*up.NULL_TOKENS), F.lit("")).otherwise(v))
    flag = F.when(F.col(f"`{scoring.RISK_FLAG}`"), F.lit("True")).otherwise(F.lit("False"))
    out_vals = [F.col(scoring.OUTCOME)] + [F.col(f"`{c}`").cast("string") for c in outs[1:-1]] + [flag]
    text = F.array_join(F.concat(F.transform(null_tok, _csv_field), F.array(*[_csv_field(v) for v in out_vals])), ",")
    # Output line numbers: rank by line_no within each upload, using running
    # offsets over line-number blocks so that no upload is ranked in one task.
    tagged = stored(scored.select("upload_id", "line_no", (F.col("line_no") / 4096).cast("bigint").alias("_b"), text.alias("text")), "scored_lines")
    per_block = tagged.groupBy("upload_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy("upload_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy("upload_id", "_b").orderBy("line_no")
    ranked = tagged.withColumn("_r", F.row_number().over(w_in)).join(offsets, ["upload_id", "_b"])
    body_lines = ranked.select("upload_id", (F.col("_off") + F.col("_r") + 1).cast("bigint").alias("out_line_no"),
                               "text")
    head = (up.dialects(lines).where("accepted")
            .select("upload_id", F.lit(1).cast("bigint").alias("out_line_no"),
                    F.array_join(F.concat(F.transform("columns", _csv_field),
                                          F.array(*[F.lit(c) for c in outs])), ",").alias("text")))
    return head.unionByName(body_lines)


def write_scored_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one UTF-8 CSV file per accepted upload (folder upload_id=<id>)
    and return the lines written. Each line is parsed and scored once."""
    out_dir = out_dir or stable_output_dir(spark, "write_scored_csv", data_dir)
    lines = stored(scored_csv_lines(_lines(spark, data_dir), deployed_model(spark, data_dir)), "scored_csv")
    (lines.repartition("upload_id").sortWithinPartitions("upload_id", "out_line_no")
     .select("upload_id", "text").write.mode("overwrite").partitionBy("upload_id").text(out_dir))
    return lines

"""Single operators on small rows with results worked out by hand or in NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import linear, metrics, profile, scoring
from cohortlens.operators.features import cast_flag, drop_columns, engineer_features, feature_vector, label_decode
from cohortlens.operators.records import preview, select_record
from cohortlens.plans import bundles, features
from cohortlens.schema import RAW_COLUMNS, stored_name, stored_type


def test_missing_cells_and_shape(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, math.nan, None), (3, 1.0, None)], "a long, b double, c string")
    assert [tuple(r) for r in profile.null_counts(df, top=2).collect()] == [(1, "b", 2), (2, "c", 2)]
    assert tuple(profile.null_total(df).first()) == (3, 4)
    assert tuple(profile.table_shape(df).first()) == (3, 3, ["a", "b", "c"])
    assert {tuple(r) for r in profile.dtype_counts(spark, df).collect()} == {("bigint", 1), ("double", 1), ("string", 1)}


def test_fifty_values_are_categorical_and_fifty_one_are_not(spark):
    df = spark.range(102).selectExpr("id % 50 as fifty", "id % 51 as more", "cast(id % 2 as double) as real")
    found = {r.feature: (r.distinct, r.is_categorical) for r in
             profile.detect_categoricals(spark, df, df.columns).collect()}
    assert found == {"fifty": (50, True), "more": (51, False), "real": (2, False)}
    options = profile.category_options(spark, df, df.columns).collect()
    assert [(r.feature, r.options) for r in options] == [("fifty", list(range(50)))]


def test_engineered_row(spark):
    raw = {stored_name(name): 1 for name in RAW_COLUMNS}
    raw |= {"curricular_units_1st_sem_enrolled": 4, "curricular_units_1st_sem_approved": 1,
            "curricular_units_1st_sem_evaluations": 8, "curricular_units_2nd_sem_enrolled": 0,
            "curricular_units_2nd_sem_approved": 3, "curricular_units_2nd_sem_evaluations": 2}
    schema = ", ".join(f"{name} {stored_type(name)}" for name in raw)
    row = [float(v) if stored_type(name) == "double" else v for name, v in raw.items()]
    got = engineer_features(spark.createDataFrame([tuple(row)], schema)).first().asDict()
    assert len(got) == 36 and got["course"] == 1
    # No enrolled units count as one, and ratios end at 1.
    assert list(got.items())[-6:] == [
        ("approval_ratio_1st", 0.25), ("approval_ratio_2nd", 1.0), ("approval_trend", 2), ("enrollment_trend", -4),
        ("evaluation_ratio_1st", 1.0), ("evaluation_ratio_2nd", 1.0)]


def test_scaling_and_weights(spark):
    df = spark.createDataFrame([(0, 1.0, 7.0), (0, 3.0, 7.0), (0, None, 7.0), (1, 5.0, 7.0)], "y long, x double, same double")
    scaled = [tuple(r) for r in linear.standard_scale(df, ["x", "same"]).collect()]
    unit = 2 / math.sqrt(8 / 3)
    assert scaled == [(pytest.approx(-unit), 0.0), (pytest.approx(0), 0.0), (None, 0.0), (pytest.approx(unit), 0.0)]
    weights = {r.y: (r.rows, r.weight) for r in linear.balanced_weights(df, "y").collect()}
    assert weights == {0: (3, pytest.approx(2 / 3)), 1: (1, 2.0)}


def test_logistic_fit_reaches_the_optimum(spark):
    rng = np.random.default_rng(3)
    x, weight = rng.normal(size=(240, 3)), rng.uniform(0.5, 2, 240)
    y = (x @ rng.normal(size=(3, 3)) + rng.gumbel(size=(240, 3))).argmax(axis=1)
    df = spark.createDataFrame([(*map(float, a), int(b), float(c)) for a, b, c in zip(x, y, weight)],
                               "a double, b double, c double, label long, weight double")
    model = linear.logistic_fit(df, ["a", "b", "c"], "label", "weight", C=0.5)

    # Newton's method on the same loss; intercepts are settled up to a common shift.
    design, theta, truth = np.c_[x, np.ones(240)], np.zeros((4, 3)), np.eye(3)[y]
    penalty = np.diag(np.repeat([1.0, 1.0, 1.0, 0.0], 3))
    for _ in range(50):
        p = np.exp(design @ theta)
        p /= p.sum(axis=1, keepdims=True)
        slope = design.T @ ((p - truth) * (0.5 * weight)[:, None])
        curve = np.einsum("n,ni,nj,nab->iajb", 0.5 * weight, design, design,
                          np.einsum("na,ab->nab", p, np.eye(3)) - np.einsum("na,nb->nab", p, p)).reshape(12, 12)
        theta -= np.linalg.lstsq(curve + penalty, slope.ravel() + penalty @ theta.ravel(), rcond=1e-10)[0].reshape(4, 3)
    assert np.allclose(model.coefficientMatrix.toArray(), theta[:3].T, atol=1e-5)
    got = model.interceptVector.toArray()
    assert np.allclose(got - got.mean(), theta[3] - theta[3].mean(), atol=1e-5)


def test_log_loss_has_a_floor(spark):
    df = spark.createDataFrame([(0, [0.5, 0.5]), (1, [1.0, 0.0])], "y long, p array<double>")
    got = metrics.log_loss(df, "y", "p").first()
    assert got.records == 2 and math.isclose(got.log_loss, -(math.log(0.5) + math.log(1e-15)) / 2)


def test_prediction_summary(spark):
    df = spark.createDataFrame([("Dropout", True), ("Dropout", False), ("Graduate", False)],
                               f"{scoring.OUTCOME} string, {scoring.RISK_FLAG} boolean")
    assert {tuple(r) for r in scoring.prediction_summary(df).collect()} == {("Dropout", 2, 1), ("Graduate", 1, 0)}


def test_saved_bundle_reads_back_equal(spark, sf001):
    trees = spark.read.parquet(f"{sf001}/model_trees.parquet")
    nodes = bundles.save_model_bundle(spark, sf001).select(*trees.columns)
    assert nodes.count() == trees.count() and nodes.exceptAll(trees).isEmpty()
    known = {r.feature: (r.is_categorical, r.default_value) for r in
             spark.read.parquet(f"{sf001}/model_features.parquet").collect()}
    got = bundles.load_model_bundle(spark, sf001).collect()
    assert {r.feature: (r.is_categorical, r.default_value) for r in got} == known
    assert {tuple(r.class_names) for r in got} == {("Dropout", "Enrolled", "Graduate")}


def test_requests_keep_what_is_given_and_unknown_codes_go(spark, sf001, tmp_path):
    rejected = str(tmp_path / "rejected")
    given = {r.request_id: r.asDict() for r in spark.read.parquet(f"{sf001}/what_if_requests.parquet").collect()}
    filled = {r.request_id: r.asDict() for r in features.fill_defaults(spark, sf001, rejected_dir=rejected).collect()}
    away = {r.request_id for r in spark.read.parquet(rejected).collect()}
    assert away | set(filled) == set(given) and not away & set(filled)
    assert {i for i, row in given.items() if row["course"] == 9999} <= away
    for i, row in filled.items():
        assert None not in row.values()
        assert all(given[i][name] in (None, value) for name, value in row.items() if name in given[i])


def test_dropped_columns_match_by_case(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Target int, target_code int, `a.b` int")
    assert drop_columns(df, ["Target", "a.b"]).columns == ["target_code"]
    assert drop_columns(df, ["target", "none"], strict=False).columns == df.columns
    with pytest.raises(ValueError, match="target.*none"):
        drop_columns(df, ["target", "none", "Target"])


def test_flags_truncate_and_must_be_there(spark):
    df = spark.createDataFrame([(1, 1.9), (2, None)], "id long, debtor double")
    assert [r[0] for r in df.select(cast_flag(F.col("debtor"), "debtor", strict=False)).collect()] == [1, None]
    assert df.where("id = 1").select(cast_flag(F.col("debtor"), "debtor")).first()[0] == 1
    with pytest.raises(Exception, match="missing value in flag debtor"):
        df.select(cast_flag(F.col("debtor"), "debtor")).collect()


def test_vectors_and_class_names(spark):
    df = spark.createDataFrame([(2, 5, math.nan, None), (0, 1, 0.5, 7)], "c long, x long, y double, z long")
    got = [tuple(r) for r in df.select(feature_vector(["z", "x", "y"]), label_decode(F.col("c"), ["a", "b", "c"])).collect()]
    assert got == [([None, 5.0, None], "c"), ([7.0, 1.0, 0.5], "a")]


def test_current_versions_by_id(spark):
    rows = [(3, 1, "old"), (3, 2, "new"), (1, 5, "one"), (2, 4, "two"), (2, 4, "two")]
    versions = spark.createDataFrame(rows, "record_id long, loaded_at long, state string")
    assert [tuple(r) for r in select_record(versions, 3).collect()] == [(3, 2, "new")]
    assert [r.record_id for r in preview(versions.where("state != 'old'"), n=2).collect()] == [1, 2]


def test_medians_of_many_values_are_exact(spark):
    rng = np.random.default_rng(1)
    for values in (rng.normal(size=4001), np.round(rng.normal(size=3000), 1), np.arange(2.0), np.repeat([1.0, 9.0], 500)):
        df = spark.createDataFrame([(float(v), None) for v in values], "x double, nothing double").repartition(5)
        found = {r.feature: r["median"] for r in profile.exact_medians(df, ["x", "nothing"]).collect()}
        assert found == {"x": np.median(values), "nothing": None}


def test_logistic_fit_reads_the_rows_a_few_times(spark, monkeypatch):
    rng, passes, sums = np.random.default_rng(5), [], linear._loss_and_slopes
    df = spark.createDataFrame([(float(a), float(a + b), int(a + rng.normal() > 0)) for a, b in rng.normal(size=(300, 2))], "a double, b double, label long")
    monkeypatch.setattr(linear, "_loss_and_slopes", lambda *args: passes.append(1) or sums(*args))
    linear.logistic_fit(df, ["a", "b"], "label")
    assert len(passes) <= 10

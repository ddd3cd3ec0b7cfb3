"""Edge cases of the column functions and the feature recipe."""

import math

from pyspark.sql import functions as F

from cohortlens.functions.columns import argmax_index, clean_name as clean_expr, clip, safe_ratio
from cohortlens.schema import clean_name, stored_name
from cohortlens.operators.scoring import risk_flag
from cohortlens.operators.features import label_encode


def test_safe_ratio_and_clip(spark):
    rows = [(0, 0), (3, 0), (9, 6), (-1, 6), (None, 6), (2, None)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(clip(safe_ratio(F.col("n"), F.col("d")))).collect()]
    assert got == [0.0, 1.0, 1.0, 0.0, None, None]


def test_nan_is_missing_not_clipped(spark):
    df = spark.createDataFrame([(float("nan"), 2.0)], "n double, d double")
    assert df.select(clip(safe_ratio(F.col("n"), F.col("d")))).collect()[0][0] is None


def test_name_rules(spark):
    # header names as they arrive in uploads: a byte-order mark, a tab, doubled spaces
    raw = ["﻿Marital status", "Admission grade\t", "Application  order", "Mother's occupation"]
    assert [clean_name(r) for r in raw] == ["Marital status", "Admission grade", "Application order",
                                            "Mother's occupation"]
    assert [clean_name(clean_name(r)) for r in raw] == [clean_name(r) for r in raw]
    df = spark.createDataFrame([(r,) for r in raw], "n string")
    assert [r[0] for r in df.select(clean_expr(F.col("n"))).collect()] == [clean_name(r) for r in raw]
    assert stored_name("Mother's occupation") == "mothers_occupation"
    assert stored_name("Curricular units 1st sem (grade)") == "curricular_units_1st_sem_grade"
    assert stored_name("Daytime/evening attendance") == "daytime_evening_attendance"


def test_risk_flag_is_inclusive(spark):
    df = spark.createDataFrame([(0.60,), (0.5999,)], "p double")
    assert [r[0] for r in df.select(risk_flag("p", 0.60)).collect()] == [True, False]


def test_argmax_lowest_index_on_ties(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.1, 0.2, 0.7],)], "p array<double>")
    assert [r[0] for r in df.select(argmax_index(F.col("p"))).collect()] == [0, 2]


def test_label_encode_rejects_other_case_and_null(spark):
    df = spark.createDataFrame([("Dropout",), ("dropout",), (None,), ("Graduate",), (" Enrolled",)], "target string")
    enc, rej = label_encode(df)
    assert sorted((r.target, r.label) for r in enc.collect()) == [("Dropout", 0), ("Graduate", 2)]
    assert rej.count() == 3
    assert not math.isnan(1.0)

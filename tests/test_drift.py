"""Shifts between made-up tables, against plain Python."""

import random

import pytest

from cohortlens.operators.drift import distribution_shift


def test_shift_and_missing_shares(spark):
    rng = random.Random(0)
    first = [(rng.choice([1.0, 2.0, None]), rng.gauss(0, 1), None, 1.0) for _ in range(400)]
    second = [(rng.choice([2.0, 3.0]), rng.choice([rng.gauss(1, 2), float("nan"), 0.5]), 1.0, 2.0) for _ in range(300)]
    a, b = (spark.createDataFrame(rows, "kind double, size double, gone double, apart double") for rows in (first, second))
    kinds = {"kind": True, "size": False, "gone": False, "apart": False}
    found = {r.feature: tuple(r)[1:] for r in distribution_shift(a, b, kinds, ranges=7).collect()}
    for i, (name, categorical) in enumerate(kinds.items()):
        xs, ys = ([r[i] for r in rows if r[i] is not None and r[i] == r[i]] for rows in (first, second))
        values = set(xs) | set(ys)
        if not xs or not ys:
            shift = None
        elif categorical:
            shift = sum(abs(xs.count(v) / len(xs) - ys.count(v) / len(ys)) for v in values) / 2
        else:
            shift = max(abs(sum(x <= v for x in xs) / len(xs) - sum(y <= v for y in ys) / len(ys)) for v in values)
        assert found[name] == pytest.approx((1 - len(xs) / 400, 1 - len(ys) / 300, shift))
    assert found["apart"][2] == 1.0


def test_an_empty_table_has_no_shares(spark):
    full = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert [tuple(r) for r in distribution_shift(full, full.limit(0), {"x": False}).collect()] == [("x", 0.5, None, None)]

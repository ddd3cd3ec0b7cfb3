"""Risk reports on made-up probabilities, against plain Python."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from test_models import model

from cohortlens.operators import risk


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(0)
    ps = [0.0, 0.29, 0.57, 0.58, 0.6, 1.0, 0.07, 0.14] + [rng.choice([rng.random(), round(rng.random(), 2)]) for _ in range(300)]
    rows = [(i, p, rng.random() < p, rng.choice([1, 1, 1, 2, None])) for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "id long, p double, left_early boolean, course long").cache()


def test_every_threshold_counts_the_records_at_or_above_it(scored):
    rows = scored.collect()
    found = {r.threshold_pct: tuple(r)[1:] for r in risk.threshold_report(scored, F.col("left_early")).collect()}
    for pct in range(101):
        flagged = [r for r in rows if r.p >= pct / 100]
        hits = sum(r.left_early for r in flagged)
        assert found[pct] == (len(flagged), hits, hits / max(len(flagged), 1), hits / sum(r.left_early for r in rows))
    nothing = {tuple(r)[1:] for r in risk.threshold_report(scored.limit(0), F.col("left_early")).collect()}
    assert nothing == {(0, 0, 0.0, 0.0)}


def test_ranks_do_not_depend_on_the_ranges(scored):
    found = {r.id: r["rank"] for r in risk.rank_in_groups(scored, "course", "id", ranges=7).collect()}
    for course in (1, 2, None):
        own = sorted((r for r in scored.collect() if r.course == course), key=lambda r: (-r.p, r.id))
        assert [found[r.id] for r in own] == list(range(1, len(own) + 1))


def test_groups_keep_nulls_and_add_up(scored):
    found = {r.value: r for r in risk.group_report(scored, ["course"], F.col("left_early")).collect()}
    for course in (1, 2, None):
        own = [r for r in scored.collect() if r.course == course]
        caught = sum(r.left_early and r.p >= 0.6 for r in own)
        positives, flagged = sum(r.left_early for r in own), sum(r.p >= 0.6 for r in own)
        assert tuple(found[course])[2:] == (len(own), positives, flagged, caught / positives, (flagged - caught) / (len(own) - positives))


def test_only_changed_flags_of_complete_pairs_are_listed(spark):
    rows = [(1, 20, 1, 0.7), (1, 10, 2, 0.5), (2, 20, 1, 0.59), (2, 10, 2, 0.6), (3, 20, 1, 0.9), (4, 20, 1, 0.9), (4, 10, 2, 0.8), (5, 10, 2, 0.9)]
    found = risk.flag_changes(spark.createDataFrame(rows, "k long, v long, age int, p double"), "k", "v").collect()
    assert sorted(map(tuple, found)) == [(1, 10, 20, 0.5, 0.7, "raised"), (2, 10, 20, 0.6, 0.59, "cleared")]


def test_plans_take_the_fewest_changes_that_help(spark):
    # The first record's risk falls from 0.81 to 0.60; the second has nothing left to change; the third isn't flagged.
    rows = spark.createDataFrame([(1, 0.0, 0, 5.0), (2, 0.0, 1, 5.0), (3, 1.0, 1, 5.0)], "id long, approval_ratio_2nd double, tuition_ok long, grade_1 double")
    df = risk.with_probability(rows, model())
    plans = {r.id: (r.changes, r.new_p) for r in risk.support_plans(df, model(), "id", 0.605, {"tuition_ok": 1}).collect()}
    assert plans == {1: (["tuition_ok"], pytest.approx(0.604456, abs=1e-5))}
    assert {r.id: r.changes for r in risk.support_plans(df, model(), "id", 0.6, {"tuition_ok": 1}).collect()} == {1: None, 2: None}


def test_plans_are_made_where_records_lie(spark):
    rows = spark.createDataFrame([(1, 0.0, 0, 5.0), (1, 0.0, 0, 5.0), (None, 0.0, 0, 5.0)], "id long, approval_ratio_2nd double, tuition_ok long, grade_1 double")
    plans = risk.support_plans(risk.with_probability(rows, model()), model(), "id", 0.605, {"tuition_ok": 1, "grade_1": 9})
    assert sorted((r.id or 0, r.changes) for r in plans.collect()) == [(0, ["tuition_ok"]), (1, ["tuition_ok"]), (1, ["tuition_ok"])]
    steps = plans._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in steps and "Join" not in steps


def test_history_counts_what_stood_at_each_months_end(spark):
    def month(n):
        return date(2023 + n // 12, n % 12 + 1, 1)

    rng = random.Random(1)
    rows = []
    for _ in range(60):
        start = rng.randrange(20)
        until = rng.choice([None, start + rng.randrange(1, 6)])
        rows.append((rng.choice([2020, 2021]), start, until, rng.random() < 0.5))
    df = spark.createDataFrame([(year, month(a), None if b is None else month(b), flag) for year, a, b, flag in rows],
                               "year long, month date, until date, flag boolean")
    found = {(r.month, r.year): (r.records, r.flagged) for r in risk.monthly_history(df, "year", F.col("flag"), month(26)).collect()}
    expected = {}
    for n in range(27):
        for year in (2020, 2021):
            standing = [flag for own, a, b, flag in rows if own == year and a <= n and (b is None or n < b)]
            if standing:
                expected[month(n), year] = (len(standing), sum(standing))
    assert found == expected

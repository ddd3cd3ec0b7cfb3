"""Scoring, explanation and metrics on small hand-made inputs."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F
from cohortlens.operators import metrics, scoring
from cohortlens.operators import ensemble
from cohortlens.operators.ensemble import ScoreTables, ensemble_from_rows, margins, predict_proba

FEATURES = ["approval_ratio_2nd", "tuition_ok", "grade_1"]
CLASSES = ["Dropout", "Enrolled", "Graduate"]
# A hand-made three-tree model: a repeated feature on a path and a missing-value branch.
NODES = [
    (0, 0, 0, "approval_ratio_2nd", 0.5, 1, 2, 1, None, 100.0, 40.0),
    (0, 0, 1, "tuition_ok", 0.5, 3, 4, 3, None, 40.0, 10.0),
    (0, 0, 2, None, None, None, None, None, -1.0, 60.0, None),
    (0, 0, 3, None, None, None, None, None, 1.5, 10.0, None),
    (0, 0, 4, None, None, None, None, None, 0.5, 30.0, None),
    (1, 1, 0, "approval_ratio_2nd", 0.25, 1, 2, 1, None, 100.0, 6.0),
    (1, 1, 1, None, None, None, None, None, -0.5, 20.0, None),
    (1, 1, 2, "approval_ratio_2nd", 0.75, 3, 4, 3, None, 80.0, 8.0),
    (1, 1, 3, None, None, None, None, None, 0.75, 40.0, None),
    (1, 1, 4, None, None, None, None, None, -0.25, 40.0, None),
    (2, 2, 0, "approval_ratio_2nd", 0.75, 1, 2, 1, None, 100.0, 30.0),
    (2, 2, 1, None, None, None, None, None, -0.75, 60.0, None),
    (2, 2, 2, "grade_1", 6.0, 3, 4, 4, None, 40.0, 4.0),
    (2, 2, 3, None, None, None, None, None, 0.5, 10.0, None),
    (2, 2, 4, None, None, None, None, None, 1.25, 30.0, None),
]
COLS = ["tree", "class", "node", "feature", "threshold", "left", "right", "missing", "leaf", "cover", "gain"]


def model():
    return ensemble_from_rows([dict(zip(COLS, r)) for r in NODES], FEATURES, CLASSES, columns=FEATURES)


def rows(spark):
    return spark.createDataFrame([(1, 0.0, 0, 5.0), (2, 0.5, 1, 10.0), (3, 1.0, 1, None)],
                                 "id bigint, approval_ratio_2nd double, tuition_ok bigint, grade_1 double")


def test_margins_and_probabilities(spark):
    m = model()
    x = np.array([[0, 0, 5], [0.5, 1, 10], [1, 1, np.nan]], dtype=float)
    assert np.allclose(margins(m, x), [[1.5, -0.5, -0.75], [-1, 0.75, -0.75], [-1, -0.25, 1.25]])
    got = [r.p for r in predict_proba(rows(spark), m, "p").orderBy("id").collect()]
    assert np.allclose(got[0], [0.805974, 0.109077, 0.084949], atol=1e-6)


def _brute_force_shap(m, x, cls):
    """Shapley values by enumerating coalitions of the path-dependent expectation."""
    nf = len(m.columns)

    def expect(g, s):
        f = m.feat[g]
        if f < 0:
            return m.value[g]
        if f in s:
            v = x[f]
            nxt = m.miss[g] if np.isnan(v) else (m.left[g] if v < m.thr[g] else m.right[g])
            return expect(nxt, s)
        lc, rc = m.left[g], m.right[g]
        return (m.cover[lc] * expect(lc, s) + m.cover[rc] * expect(rc, s)) / m.cover[g]

    def value(s):
        return sum(expect(int(r), s) for t, r in enumerate(m.roots) if m.tree_class[t] == cls)

    phi = np.zeros(nf)
    for i in range(nf):
        others = [j for j in range(nf) if j != i]
        for k in range(len(others) + 1):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(nf - k - 1) / math.factorial(nf)
                phi[i] += w * (value(set(sub) | {i}) - value(set(sub)))
    return phi


def test_scored_rows_keep_their_inputs(spark):
    scored = scoring.score_batch(rows(spark), model())
    assert scored.columns == ["id", *FEATURES, "PredictedOutcome", "P(Dropout)", "P(Enrolled)", "P(Graduate)", "DropoutRiskFlag"]
    found = {r[0]: tuple(r)[1:] for r in scored.collect()}
    assert found[1][:4] == (0.0, 0, 5.0, "Dropout") and np.allclose(found[1][4:7], [0.805974, 0.109077, 0.084949], atol=1e-6)
    assert [(found[i][3], found[i][-1]) for i in (1, 2, 3)] == [("Dropout", True), ("Enrolled", False), ("Graduate", False)]
    assert {r.id: r.class_index for r in scoring.predict_label(rows(spark), model()).collect()} == {1: 0, 2: 1, 3: 2}


def test_classes_by_probability(spark):
    ranked = {(r.id, r["rank"]): r.class_name for r in scoring.rank_probabilities(rows(spark), model(), "id").collect()}
    # Row 2 has the margins -1, 0.75 and -0.75.
    assert [ranked[2, i] for i in (1, 2, 3)] == ["Enrolled", "Graduate", "Dropout"]


def test_metrics_fixture(spark):
    # made-up labels: class 1 is never predicted, which exercises the 0/0 rule
    actual = [0, 0, 0, 1, 1, 2, 2, 2, 2, 2]
    pred = [0, 0, 2, 0, 2, 2, 2, 2, 2, 0]
    names = ["a", "b", "c"]
    df = spark.createDataFrame([(names[a], names[p]) for a, p in zip(actual, pred)], "y string, p string")
    conf = metrics.confusion_counts(df, "y", "p", names)
    grid = {(r.actual, r.predicted): r.records for r in conf.collect()}
    assert [[grid[(a, p)] for p in names] for a in names] == [[2, 0, 1], [1, 0, 1], [1, 0, 4]]
    rep = {r.label: r for r in metrics.classification_report(conf, names).collect()}
    assert math.isclose(rep["a"].f1, 0.571429, abs_tol=1e-6) and rep["b"].f1 == 0.0
    s = metrics.classification_summary(conf, names).collect()[0]
    assert math.isclose(s.accuracy, 0.6) and math.isclose(s.macro_f1, 0.432900, abs_tol=1e-6)
    assert math.isclose(s.weighted_f1, 0.535065, abs_tol=1e-6)


def _stumps(n):
    """n trees that split on f0 or f1 at one of three thresholds."""
    rows_ = []
    for t in range(n):
        rows_ += [(t, t % 3, 0, f"f{t % 2}", float(t % 3), 1, 2, 1, None, 10.0, 1.0),
                  (t, t % 3, 1, None, None, None, None, None, 0.5 + t, 4.0, None),
                  (t, t % 3, 2, None, None, None, None, None, -0.25, 6.0, None)]
    return ensemble_from_rows([dict(zip(COLS, r)) for r in rows_], ["f0", "f1"], CLASSES, columns=["f0", "f1"])


def test_rows_are_scored_in_blocks(monkeypatch):
    m = _stumps(600)
    x = np.random.default_rng(2).uniform(-1, 3, size=(1000, 2))
    sizes, route = [], ensemble.leaf_indices
    monkeypatch.setattr(ensemble, "leaf_indices", lambda model, rows_: sizes.append(len(rows_)) or route(model, rows_))
    found = margins(m, x)
    assert sum(sizes) == 1000 and max(sizes) * 600 <= ensemble.BLOCK_CELLS
    assert np.allclose(found[-3:], margins(m, x[-3:]))


def test_looked_up_margins_equal_walked_ones(monkeypatch):
    rng = np.random.default_rng(4)
    for m in (model(), _stumps(60)):
        x = rng.choice([-1.0, 0.0, 0.25, 0.5, 0.75, 1.0, 2.0, 6.0, 7.0, np.nan], size=(5000, len(m.columns)))
        assert np.allclose(ScoreTables(m).margins(x), margins(m, x), atol=1e-12)
        with monkeypatch.context() as small:
            small.setattr(ensemble, "TABLE_CELLS", 2)   # the larger trees are walked
            assert np.allclose(ScoreTables(m).margins(x), margins(m, x), atol=1e-12)
    tables = ScoreTables(_stumps(60))
    assert len(tables.tables) == 3 and tables.walked is None

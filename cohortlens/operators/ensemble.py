"""Boosted-tree ensembles stored as node tables, and scoring with them.

A model is a node table (tree, class, node, feature, threshold, left, right,
missing, leaf, cover, gain) plus an ordered feature list and class names. A
row goes left when ``value < threshold`` and to ``missing`` when the value is
NULL or NaN. The class margin is the sum of its trees' leaves; probabilities
are the softmax of the margins.

The model is small and bounded by its rounds, classes and depth, never by
the data, so it is read to the driver once and shipped to tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cohortlens.schema import clean_name, stored_name

# Node-table schema shared by the deployed model and trained models.
NODE_SCHEMA = ("tree bigint, class bigint, node bigint, feature string, threshold double, left bigint, "
               "right bigint, missing bigint, leaf double, cover double, gain double")
NODE_COLUMNS = ["tree", "class", "node", "feature", "threshold", "left", "right", "missing", "leaf", "cover", "gain"]

# Rows times trees that are scored at once.
BLOCK_CELLS = 1 << 16
# Rows that are looked up at once, and sums in one table, which should stay in a processor's cache.
LOOKUP_ROWS, TABLE_CELLS = 4096, 1 << 12


@dataclass
class TreeEnsemble:
    """Flattened trees: node ``i`` of the whole ensemble is index ``i``.

    ``feat`` is the model feature position of a split, -1 for a leaf;
    ``left``/``right``/``miss`` are global child indices; ``roots`` holds each
    tree's root index, ``tree_class`` its class.
    """

    features: list[str]            # trained names, model order
    columns: list[str]             # stored column names, model order
    class_names: list[str]
    feat: np.ndarray
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    miss: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    roots: np.ndarray
    tree_ids: np.ndarray
    tree_class: np.ndarray
    max_depth: int
    base_margin: float = 0.0
    extra: dict = field(default_factory=dict)

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    @property
    def n_splits(self) -> int:
        return int((self.feat >= 0).sum())

    def node_table(self) -> list[tuple]:
        """Rows of the node table (tree, class, node, ...), node ids local to each tree."""
        rows = []
        bounds = list(self.roots) + [len(self.feat)]
        for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            for g in range(a, b):
                split = self.feat[g] >= 0
                rows.append((int(self.tree_ids[t]), int(self.tree_class[t]), int(g - a),
                             self.features[self.feat[g]] if split else None,
                             float(self.thr[g]) if split else None,
                             int(self.left[g] - a) if split else None,
                             int(self.right[g] - a) if split else None,
                             int(self.miss[g] - a) if split else None,
                             None if split else float(self.value[g]),
                             float(self.cover[g]),
                             float(self.gain[g]) if split else None))
        return rows


def ensemble_from_rows(rows: list, features: list[str], class_names: list[str],
                       columns: list[str] | None = None) -> TreeEnsemble:
    """Build a :class:`TreeEnsemble` from node-table rows (dicts or Rows).

    Split features are matched to ``features`` by cleaned name, so a trained
    name with a stray tab still finds its column. A split that lacks its
    feature, threshold or a child can't route rows: it ends the tree there as
    a leaf of its ``leaf`` value, or 0, and what hangs below it is not used.
    """
    by_clean = {clean_name(f): i for i, f in enumerate(features)}
    trees: dict[int, dict[int, object]] = {}
    tree_cls: dict[int, int] = {}
    for r in rows:
        r = r.asDict() if hasattr(r, "asDict") else r
        trees.setdefault(int(r["tree"]), {})[int(r["node"])] = r
        tree_cls[int(r["tree"])] = int(r["class"])
    feat, thr, left, right, miss, value, cover, gain, roots, tids, tcls = ([] for _ in range(11))
    max_depth = 0
    for t in sorted(trees):
        nodes = trees[t]
        base = len(feat)
        roots.append(base)
        tids.append(t)
        tcls.append(tree_cls[t])
        local = sorted(nodes)
        if local != list(range(len(local))):
            raise ValueError(f"tree {t}: node ids must be 0..{len(local) - 1}")
        for i in local:
            r = nodes[i]
            thr_ok = r["threshold"] is not None and r["threshold"] == r["threshold"]
            is_split = (r["feature"] is not None and thr_ok and r["left"] is not None and r["right"] is not None
                        and 0 <= int(r["left"]) < len(local) and 0 <= int(r["right"]) < len(local))
            if is_split:
                name = clean_name(r["feature"])
                if name not in by_clean:
                    raise ValueError(f"tree {t} splits on unknown feature {r['feature']!r}")
                feat.append(by_clean[name])
                thr.append(float(r["threshold"]))
                left.append(base + int(r["left"]))
                right.append(base + int(r["right"]))
                m = r["missing"]
                miss.append(base + int(m if m is not None and int(m) in (int(r["left"]), int(r["right"]))
                                       else r["left"]))
                value.append(0.0)
                gain.append(float(r["gain"]) if r["gain"] is not None else 0.0)
            else:
                feat.append(-1)
                thr.append(0.0)
                left.append(base + i)
                right.append(base + i)
                miss.append(base + i)
                leaf = r["leaf"]
                value.append(float(leaf) if leaf is not None and leaf == leaf else 0.0)
                gain.append(0.0)
            cover.append(float(r["cover"]) if r["cover"] is not None else 0.0)
        depth, stack = 0, [(0, 0)]
        while stack:
            i, d = stack.pop()
            depth = max(depth, d)
            if feat[base + i] >= 0:
                if d > len(local):
                    raise ValueError(f"tree {t} has a cycle")
                stack += [(left[base + i] - base, d + 1), (right[base + i] - base, d + 1)]
        max_depth = max(max_depth, depth)
    return TreeEnsemble(
        features=list(features), columns=columns or [stored_name(f) for f in features],
        class_names=list(class_names), feat=np.array(feat, dtype=np.int64), thr=np.array(thr),
        left=np.array(left, dtype=np.int64), right=np.array(right, dtype=np.int64),
        miss=np.array(miss, dtype=np.int64), value=np.array(value), cover=np.array(cover),
        gain=np.array(gain), roots=np.array(roots, dtype=np.int64), tree_ids=np.array(tids, dtype=np.int64),
        tree_class=np.array(tcls, dtype=np.int64), max_depth=max_depth)


def load_ensemble(trees: DataFrame, features: DataFrame, classes: DataFrame) -> TreeEnsemble:
    """Read a model from its node, feature and class tables."""
    feats = [r["feature"] for r in features.select("position", "feature").orderBy("position").collect()]
    names = [r["class_name"] for r in classes.select("class_index", "class_name").orderBy("class_index").collect()]
    rows = trees.select(*NODE_COLUMNS).dropDuplicates(["tree", "node"]).collect()
    return ensemble_from_rows(rows, feats, names)


# ---------------------------------------------------------------- numpy side

def leaf_indices(model: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """(rows, trees) global index of the leaf each row reaches in each tree.

    All trees advance together, one level per step, so the work is a few
    array operations per level whatever the number of trees. A leaf is its own child.
    """
    n, width = x.shape
    feature = np.maximum(model.feat, 0)
    children = np.column_stack([model.left, model.right, model.miss]).ravel()
    values, absent = x.ravel(), np.isnan(x).ravel()
    first = np.arange(n)[:, None] * width
    cur = np.broadcast_to(model.roots, (n, len(model.roots)))
    for _ in range(model.max_depth):
        at = first + feature[cur]
        # 0 goes left, 1 right, 2 where missing values go
        side = (~(values[at] < model.thr[cur])).astype(np.int64) + absent[at]
        cur = children[3 * cur + side]
    return cur


def margins(model: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """(rows, classes) summed leaf values (plus the base margin).

    Rows go in blocks, so memory depends neither on their number nor on that of the trees.
    """
    onehot = np.zeros((len(model.roots), model.n_classes))
    onehot[np.arange(len(model.roots)), model.tree_class] = 1.0
    block = max(1, BLOCK_CELLS // max(len(model.roots), 1))
    out = np.empty((len(x), model.n_classes))
    for begin in range(0, len(x), block):
        rows = x[begin:begin + block]
        out[begin:begin + block] = model.value[leaf_indices(model, rows)] @ onehot + model.base_margin
    return out


class ScoreTables:
    """Margins by lookup.

    A row's features fall into few intervals between the model's thresholds.
    Neighbouring trees of a class share a table of their summed leaves, with a
    cell for each combination of intervals that they tell apart. Trees too
    large for a table are walked.
    """

    def __init__(self, model: TreeEnsemble):
        self.model = model
        self.cuts = [np.unique(model.thr[model.feat == f]) for f in range(len(model.columns))]
        self.tables: list[tuple[int, dict[int, np.ndarray], np.ndarray]] = []   # class, interval -> part of the cell number, sums
        walked: list[int] = []
        for c in range(model.n_classes):
            kinds, members = {}, []
            for t in np.flatnonzero(model.tree_class == c):
                own = self._kinds({}, t)
                if own is None:
                    walked.append(t)
                    continue
                joined = self._kinds(kinds, t)
                if joined is None:
                    self._add_table(c, kinds, members)
                    joined, members = own, []
                kinds = joined
                members.append(t)
            if members:
                self._add_table(c, kinds, members)
        self.walked = self._only(sorted(walked)) if walked else None

    def _only(self, trees: list[int]) -> TreeEnsemble:
        m = self.model
        return replace(m, roots=m.roots[trees], tree_ids=m.tree_ids[trees], tree_class=m.tree_class[trees], base_margin=0.0)

    def _kinds(self, kinds: dict[int, np.ndarray], tree: int) -> dict[int, np.ndarray] | None:
        """By feature, which intervals (the last one stands for a missing value) ``kinds``
        or the tree tell apart; None if a table would need too many cells."""
        m, kinds = self.model, dict(kinds)
        end = m.roots[tree + 1] if tree + 1 < len(m.roots) else len(m.feat)
        for g in range(m.roots[tree], end):
            f = int(m.feat[g])
            if f < 0:
                continue
            left = np.zeros(len(self.cuts[f]) + 2, dtype=np.int64)
            left[:np.searchsorted(self.cuts[f], m.thr[g]) + 1] = 1
            left[-1] = m.miss[g] == m.left[g]
            kinds[f] = np.unique(2 * kinds.get(f, 0) + left, return_inverse=True)[1]
            if math.prod(int(k.max()) + 1 for k in kinds.values()) > TABLE_CELLS:
                return None
        return kinds

    def _add_table(self, c: int, kinds: dict[int, np.ndarray], trees: list[int]) -> None:
        """Score one made row for each combination of intervals."""
        shape = [int(k.max()) + 1 for k in kinds.values()]
        cells = np.indices(shape).reshape(len(shape), math.prod(shape))
        x = np.zeros((math.prod(shape), len(self.cuts)))
        steps = {}
        for a, (f, kind) in enumerate(kinds.items()):
            lowest = np.concatenate([[-np.inf], self.cuts[f], [np.nan]])
            x[:, f] = lowest[np.unique(kind, return_index=True)[1]][cells[a]]
            steps[f] = kind * math.prod(shape[a + 1:])
        self.tables.append((c, steps, margins(self._only(trees), x)[:, c].copy()))

    def margins(self, x: np.ndarray) -> np.ndarray:
        """(rows, classes), equal to ``margins`` up to the order of summing."""
        out = np.full((len(x), self.model.n_classes), float(self.model.base_margin))
        for begin in range(0, len(x), LOOKUP_ROWS):
            rows = x[begin:begin + LOOKUP_ROWS].T
            interval = [np.where(np.isnan(v), len(cuts) + 1, np.searchsorted(cuts, v, side="right")) if len(cuts) else None
                        for cuts, v in zip(self.cuts, rows)]
            for c, steps, sums in self.tables:
                out[begin:begin + LOOKUP_ROWS, c] += sums[sum(step[interval[f]] for f, step in steps.items())]
        return out if self.walked is None else out + margins(self.walked, x)


# The last model used in this process and its tables.
_LAST: list = [None, None]


def score_tables(model: TreeEnsemble) -> ScoreTables:
    if _LAST[0] is not model:
        _LAST[:] = model, ScoreTables(model)
    return _LAST[1]


def softmax(m: np.ndarray) -> np.ndarray:
    z = np.exp(m - m.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def batch_matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Feature matrix of an Arrow batch; NULL becomes NaN."""
    out = np.empty((batch.num_rows, len(columns)))
    for j, c in enumerate(columns):
        arr = batch.column(c).cast(pa.float64()).fill_null(float("nan"))
        out[:, j] = arr.to_numpy(zero_copy_only=False)
    return out


# ---------------------------------------------------------------- Spark side

def predict_proba(df: DataFrame, model: TreeEnsemble, out: str = "probs",
                  margins_out: str | None = None) -> DataFrame:
    """Append ``out``: array<double> of class probabilities in class order.

    Each row is scored where it lies, vectorized over Arrow batches.
    """
    missing = [c for c in model.columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing model features: {missing}")
    fields = list(df.schema.fields) + [StructField(out, ArrayType(DoubleType(), False), False)]
    if margins_out:
        fields.append(StructField(margins_out, ArrayType(DoubleType(), False), False))
    schema = StructType(fields)
    sc = df.sparkSession.sparkContext
    shipped = sc.broadcast(model)
    cols = list(model.columns)
    k = model.n_classes

    def score(batches):
        tables = score_tables(shipped.value)
        for b in batches:
            x = batch_matrix(b, cols)
            mg = tables.margins(x)
            p = softmax(mg)
            arrays = list(b.columns) + [pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), k).cast(
                pa.list_(pa.float64()))]
            if margins_out:
                arrays.append(pa.FixedSizeListArray.from_arrays(pa.array(mg.ravel()), k).cast(pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
                list(b.schema) + [pa.field(out, pa.list_(pa.float64()), False)]
                + ([pa.field(margins_out, pa.list_(pa.float64()), False)] if margins_out else [])))

    return df.mapInArrow(score, schema)

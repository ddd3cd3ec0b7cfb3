"""Standardization, class-balanced weights and the multinomial logistic
baseline, fitted by Newton's method on sums that tasks compute."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import argmax_index, col, nan_to_null
from cohortlens.operators.ensemble import batch_matrix


def scaling_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Per column: mean and population standard deviation of its non-null,
    non-NaN values (0 becomes 1). Each task returns one row of moments."""
    def moments(batches):
        total = np.zeros((3, len(columns)))
        for b in batches:
            if not b.num_rows:
                continue
            x = batch_matrix(b, names)
            n = (~np.isnan(x)).sum(axis=0)
            lowest = np.nan_to_num(np.fmin.reduce(x, axis=0))   # a constant's deviation is 0 exactly
            mean = lowest + np.nansum(x - lowest, axis=0) / np.maximum(n, 1)
            total = _joined(total, np.array([n, mean, np.nansum((x - mean) ** 2, axis=0)]))
        yield pa.RecordBatch.from_pydict({"moments": pa.array([total.ravel()], pa.list_(pa.float64()))})

    names = [f"c{i}" for i in range(len(columns))]
    total = np.zeros((3, len(columns)))
    for row in df.select(*[col(c).cast("double").alias(n) for c, n in zip(columns, names)]).mapInArrow(moments, "moments array<double>").collect():
        total = _joined(total, np.reshape(row.moments, (3, -1)))
    return {c: (mean, math.sqrt(squares / n) or 1.0) if n else (None, 1.0) for c, (n, mean, squares) in zip(columns, total.T.tolist())}


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Counts, means and summed squared deviations of two sets of rows together."""
    n = a[0] + b[0]
    share, apart = b[0] / np.maximum(n, 1), b[1] - a[1]
    return np.array([n, a[1] + apart * share, a[2] + b[2] + apart ** 2 * a[0] * share])


def standard_scale(df: DataFrame, columns: list[str], stats: dict[str, tuple[float, float]] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """``(value - mean) / deviation`` for each column; NULL and NaN become NULL.
    Statistics default to those of ``df`` itself (pass the training rows'
    statistics to scale other rows the same way)."""
    stats = stats or scaling_stats(df, columns)
    keep = keep or []
    scaled = []
    for c in columns:
        m, s = stats[c]
        x = nan_to_null(col(c).cast("double"))
        scaled.append(((x - F.lit(m)) / F.lit(s)).alias(c) if m is not None else F.lit(None).cast("double").alias(c))
    return df.select(*[col(k) for k in keep], *scaled)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and the weight ``n / (k * rows)``, k the classes present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # The window spans the class table only: one row per class.
    everything = Window.partitionBy()
    n, k = F.sum("rows").over(everything), F.count(F.lit(1)).over(everything)
    return counts.select(label, "rows", (n / (k * F.col("rows"))).alias("weight"))


def with_balanced_weight(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Append the class-balanced weight of each row (the class table is
    at most one row per class and is broadcast)."""
    w = balanced_weights(df, label).select(label, F.col("weight").alias(weight))
    return df.join(F.broadcast(w), label)


@dataclass
class LogisticModel:
    """Coefficients (classes x features) and intercepts of a fitted regression."""

    coefficientMatrix: DenseMatrix
    interceptVector: DenseVector


def _blocks(rows: DataFrame) -> RDD:
    """rows as arrays of doubles, several thousand rows in each, kept for repeated passes."""
    def pack(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"block": [batch_matrix(b, b.schema.names).tobytes()]})

    return rows.mapInArrow(pack, "block binary").rdd.map(lambda row: bytes(row.block)).persist(StorageLevel.MEMORY_AND_DISK)


def _loss_and_slopes(blocks: RDD, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The weighted log loss at ``theta`` (classes, features + 1), its gradient
    and its second derivatives. Each task returns one array of sums."""
    k, d = theta.shape
    pairs = [(a, b) for a in range(k - 1) for b in range(a, k - 1)]

    def sums(own):
        total = np.zeros(1 + k * d + len(pairs) * d * d)
        for block in own:
            x = np.frombuffer(block).reshape(-1, d + 1)
            y, w, x = x[:, 0].astype(int), x[:, 1], np.column_stack([x[:, 2:], np.ones(len(x))])
            m = x @ theta.T
            m -= m.max(axis=1, keepdims=True)
            p = np.exp(m)
            norm = p.sum(axis=1)
            p /= norm[:, None]
            at = np.arange(len(x)), y
            total[0] += w @ (np.log(norm) - m[at])
            off = p.copy()
            off[at] -= 1
            total[1:1 + k * d] += ((off * w[:, None]).T @ x).ravel()
            total[1 + k * d:] += np.concatenate([((x * (w * p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x).ravel() for a, b in pairs] or [[]])
        yield total

    total = blocks.mapPartitions(sums).treeReduce(np.add)
    curve = np.zeros((k, d, k, d))
    for (a, b), block in zip(pairs, total[1 + k * d:].reshape(-1, d, d)):
        curve[a, :, b], curve[b, :, a] = block, block
    # Probabilities add up to 1, so the blocks of a class add up to 0.
    curve[:, :, -1] = -curve[:, :, :-1].sum(axis=2)
    curve[-1] = -curve[:-1].sum(axis=0)
    return total[0], total[1:1 + k * d], curve.reshape(k * d, k * d)


def logistic_fit(train: DataFrame, features: list[str], label: str, weight: str | None = None,
                 C: float = 1.0, max_iter: int = 100, tol: float = 1e-9) -> LogisticModel:
    """Multinomial logistic regression minimizing
    ``0.5 * |W|^2 + C * sum_i w_i * (-log softmax(W x_i + b)[y_i])``.

    Newton's method: a pass over the rows for each step, and about ten steps
    whatever their number. The last step is the one that promises to lower the
    loss by less than its share ``tol``; errors square with each step, so what
    is left then is far smaller. Intercepts are not penalized and add up to 0.
    Features must be complete and already scaled.
    """
    w = col(weight) if weight else F.lit(1.0)
    rows = train.select(col(label).cast("double").alias("y"), (w * F.lit(float(C))).cast("double").alias("w"),
                        *[col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    total_w, last = rows.agg(F.sum("w"), F.max("y")).first()
    k, d = int(last) + 1, len(features) + 1
    penalty = np.tile([1.0] * len(features) + [0.0], k)
    # Only differences of intercepts matter to the loss; this holds their sum.
    held = np.kron(np.ones((k, k)), np.diag([0.0] * len(features) + [total_w]))
    blocks = _blocks(rows)
    theta, step, before, loss_before = np.zeros(k * d), None, None, math.inf
    for _ in range(max_iter):
        loss, slope, curve = _loss_and_slopes(blocks, theta.reshape(k, d))
        loss += 0.5 * penalty @ theta ** 2
        if math.isnan(loss):
            raise ValueError("features must be complete")
        if loss > loss_before * (1 + 1e-12):
            step = step / 2
            theta = before - step
            continue
        slope = slope + penalty * theta
        step = np.linalg.solve(curve + np.diag(penalty) + held, slope)
        before, loss_before, theta = theta, loss, theta - step
        if slope @ step <= tol * loss:
            break
    blocks.unpersist()
    theta = theta.reshape(k, d)
    return LogisticModel(DenseMatrix(k, d - 1, theta[:, :-1].ravel(order="F")), DenseVector(theta[:, -1]))


def logistic_predict(df: DataFrame, model: LogisticModel, features: list[str], out: str = "prediction") -> DataFrame:
    """Predicted class index (as bigint) for complete feature rows."""
    margins = [sum((col(f) * F.lit(float(w)) for f, w in zip(features, own)), F.lit(float(b)))
               for own, b in zip(model.coefficientMatrix.toArray(), model.interceptVector.toArray())]
    incomplete = F.raise_error(F.lit("features must be complete")).cast("bigint")
    return df.withColumn("_margins", F.array(*margins)).withColumn(out, F.coalesce(argmax_index(F.col("_margins")), incomplete)).drop("_margins")

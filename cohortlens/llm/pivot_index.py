"""Nearest vectors by the order in which they see a set of pivots.

Each vector is posted, with its pivot order, in the inverted files of its
nearest pivots. A query reads the files of more pivots than that and ranks what
is posted there by the footrule distance between pivot orders. Only for the
best share it computes exact inner products. Files are dealt into blocks of bounded size, so a vector that
occurs very often doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

PIVOTS = 256
ORDER = 64  # pivots of an order that the footrule distance looks at
POSTED, PROBED = 8, 32
BLOCK = 4000


def comparable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, zero, non-finite or null-holding vectors and those of a rarer length."""
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to PIVOTS different unit vectors, picked by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).collect()
    found = np.array([row.vector for row in rows])
    _, first = np.unique(found, axis=0, return_index=True)
    found = found[np.sort(first)][:PIVOTS]
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots each vector is nearest to, in order."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :ORDER]


def footrules(order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The footrule distance of one pivot order to others, less a constant.

    places has a row per pivot with its place in each other order, or the
    orders' length where it is missing. A pivot at place i here and t there
    adds |t - i|; those that only the other order has add what the places t
    of the common ones leave over, hence |t - i| + t.
    """
    own = np.arange(len(order), dtype=np.int16)[:, None]
    return np.maximum(2 * places[order] - own, own).sum(axis=0, dtype=np.int32)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _search_block(rows: pa.Table, pivots: int, k: int, share: float) -> pa.Table:
    """The k best of a block of one file for each of its queries."""
    rows = rows.sort_by("vec_id")
    asks, ids = rows["asks"].to_numpy(), rows["vec_id"].to_numpy()
    vectors, orders = _matrix(rows["vector"]).astype(np.float64), _matrix(rows["pivots"])
    posted, posted_ids, length = vectors[~asks], ids[~asks], orders.shape[1]
    places = np.full((pivots, len(posted)), length, np.int16)
    places[orders[~asks].T, np.arange(len(posted))] = np.arange(length, dtype=np.int16)[:, None]
    file, homes = rows["file"][0].as_py(), orders[~asks][:, :POSTED]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query, own, order in zip(vectors[asks], ids[asks], orders[asks], strict=True):
        # A vector posted in several of the files that the query reads counts in that of its nearest pivot.
        read = np.zeros(pivots, bool)
        read[order[:PROBED]] = True
        home = homes[np.arange(len(homes)), read[homes].argmax(axis=1)]
        near = np.flatnonzero((home == file) & (posted_ids != own))
        best = max(k, int(len(near) * share))
        if len(near) > best:
            ranked = footrules(order, places)[near].astype(np.int64) * len(near) + np.arange(len(near))
            near = near[np.argpartition(ranked, best)[:best]]
        scores = posted[near] @ query
        if len(near) > k:
            # Products are rounded differently in every block, so what is as good as the k-th stays until the exact sums below.
            least = np.partition(scores, -k)[-k]
            near = near[scores >= least - 1e-12 * np.abs(posted[near]).max() * np.abs(query).sum()]
        scores = np.cumsum(posted[near] * query, axis=1)[:, -1]
        best = np.lexsort((posted_ids[near], -scores))[:k]
        found.append((np.full(len(best), own), posted_ids[near][best], scores[best]))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.3) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the largest inner product found.

    Both tables have vec_id and embedding. A query doesn't find rows with its
    own vec_id. Ties go to the smaller vec_id, and rows that repeat a vec_id
    with the same vector count once. share is the part of each file that is
    reranked, at least k vectors. Pivot orders know directions only, so vectors
    of very unequal lengths need a larger share for the same recall.
    """
    posted, asked = saved(comparable(vectors)), comparable(queries)
    if posted.isEmpty() or asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = choose_pivots(posted)

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = nearest_pivots(_matrix(pa.chunked_array([batch["vector"]])).astype(np.float64), pivots).astype(np.int16)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), near.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "pivots"])

    def entries(rows: DataFrame, width: int) -> DataFrame:
        ordered = saved(rows.mapInArrow(with_pivots, f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, pivots array<smallint>"))
        return ordered.select("*", F.explode(F.slice("pivots", 1, width)).alias("file"))

    def blocks(entries: DataFrame) -> list[int]:
        counts = dict(entries.groupBy("file").count().collect())
        return [1 + counts.get(file, 0) // BLOCK for file in range(len(pivots))]

    posts, asks = entries(posted, POSTED), entries(asked, PROBED)
    post_blocks, ask_blocks = F.lit(blocks(posts)), F.lit(blocks(asks))
    own_post, own_ask = (F.pmod(F.xxhash64("vec_id"), F.get(n, F.col("file"))).cast("int") for n in (post_blocks, ask_blocks))
    posts = posts.select("*", F.lit(False).alias("asks"), own_post.alias("a"), F.explode(F.sequence(F.lit(0), F.get(ask_blocks, F.col("file")) - 1)).alias("b"))
    asks = asks.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.get(post_blocks, F.col("file")) - 1)).alias("a"), own_ask.alias("b"))
    found = posts.unionByName(asks).groupBy("file", "a", "b").applyInArrow(
        lambda rows: _search_block(rows, len(pivots), k, share), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).select(
        "query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

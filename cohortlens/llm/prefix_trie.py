"""The trie of all conversations by their turns: which beginnings they share and what sharing saves.

A conversation is a path, one step of 16 bytes for every turn, so paths in byte
order have each subtree side by side. Distinct paths are dealt into shards by
range. The splitters between shards are paths too: together they are a small
trie, the skeleton, and only its nodes have conversations on both sides of a
splitter. Neighbouring splitter paths and the steps they share are sent to
every shard. A shard finishes all its other nodes alone; for nodes of the
skeleton it returns its part of each sum, and the parts are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

STEP = 16
PATHS_PER_SHARD = 50_000
#: Conversations whose ids are joined before they are sent to where a digest is made.
IDS_PER_CHUNK = 4096
NO_IDS = hashlib.sha256().hexdigest()

PATHS = "path binary, words array<int>, n_ends long, least long, ends_sha256 string"
NODES = ("node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def count_words(text: str) -> Column:
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), ""))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) for every conversation; words is the number of words of each turn.

    turns has conv_id, turn, role and text. A null role or text counts as empty,
    and turns without a number come first; those that share one are in the
    order of their digests. Rows without conv_id belong nowhere and are left
    out. conversations may name further conv_ids, which have no turns.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    steps = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")).select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("step"),
        count_words("text").alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    grouped = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return grouped.select("conv_id", F.unhex(F.array_join("steps.step", "")).alias("path"), F.col("steps.words").alias("words"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row for equal paths: how many conversations they are, the smallest conv_id, and a digest of all.

    The digest is the SHA-256 of the ascending, comma-joined ids. It is updated
    piece by piece, so a conversation that very many others repeat needs no
    more memory than one.
    """
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    chunks = paths.groupBy("path", "words", chunk.alias("chunk")).agg(F.sort_array(F.collect_set("conv_id")).alias("ids")).select(
        "path", "words", "chunk", F.size("ids").alias("n"), F.col("ids")[0].alias("least"), F.array_join("ids", ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hashed = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last and row["path"] == last["path"]:
                    hashed.update(b",")
                    last["n_ends"] += row["n"]
                else:
                    if last:
                        done.append({**last, "ends_sha256": hashed.hexdigest()})
                    last, hashed = {"path": row["path"], "words": row["words"], "n_ends": row["n"], "least": row["least"]}, hashlib.sha256()
                hashed.update(row["ids"].encode())
            yield from _batches(done, PATHS)
        if last:
            yield from _batches([{**last, "ends_sha256": hashed.hexdigest()}], PATHS)

    return chunks.repartition("path").sortWithinPartitions("path", "chunk").mapInArrow(digest, PATHS)


def _batches(rows: list[dict], schema: str) -> list[pa.RecordBatch]:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])
    return pa.Table.from_pylist(rows, fields).to_batches()


def shared_steps(a: bytes, b: bytes) -> int:
    """How many steps two paths have in common from the root."""
    most = min(len(a), len(b)) // STEP
    return next((i for i in range(most) if a[i * STEP:i * STEP + STEP] != b[i * STEP:i * STEP + STEP]), most)


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A name of fixed length for each node of the path from the root down to depth."""
    hashed, keys = hashlib.sha256(), []
    for i in range(depth + 1):
        keys.append(hashed.digest())
        hashed.update(path[i * STEP:i * STEP + STEP])
    return keys


def _grow(before: dict[int, int], after: dict[int, int]) -> Callable[[pa.Table], pa.Table]:
    """Makes the nodes of one shard; before and after say down to which depth it shares nodes with its neighbours."""

    def each(table: pa.Table) -> pa.Table:
        rows = table.sort_by("path").to_pylist()
        above, below = before[rows[0]["shard"]], after[rows[0]["shard"]]
        nodes, parents, spine, last = [], [], [], b""

        def add(depth: int, words: int) -> None:
            # A node that the shard before has too was counted there, as a child and among the distinct beginnings.
            new = not (len(nodes) == depth and depth <= above)
            nodes.append({"depth": depth, "n_convs": 0, "conv_id": None, "n_children": 0, "n_leaves": 0, "saved_tokens": -words * new,
                          "ends_sha256": None, "words": words})
            parents.append(spine[-1] if spine else None)
            if spine:
                nodes[spine[-1]]["n_children"] += new
            spine.append(len(nodes) - 1)

        add(0, 0)
        for row in rows:
            del spine[shared_steps(last, row["path"]) + 1:]
            for depth in range(len(spine), len(row["words"]) + 1):
                add(depth, row["words"][depth - 1])
            last = row["path"]
            nodes[spine[-1]] |= {"n_convs": row["n_ends"], "conv_id": row["least"], "ends_sha256": row["ends_sha256"]}

        shared = dict(zip(range(above + 1), _keys(rows[0]["path"], above), strict=True)) | dict(zip(spine, _keys(last, below), strict=False))
        has_children = {parent for parent in parents} | {*spine[:below + 1]}
        for i in range(len(nodes) - 1, -1, -1):
            node, parent = nodes[i], nodes[parents[i]] if i else {"n_convs": 0, "conv_id": None, "n_leaves": 0, "saved_tokens": 0}
            node["n_leaves"] += i not in has_children
            node["saved_tokens"] += node["n_convs"] * node.pop("words")
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += node[name]
            parent["conv_id"] = node["conv_id"] if parent["conv_id"] is None else min(parent["conv_id"], node["conv_id"])
        for i, node in enumerate(nodes):
            node["node"], node["parent"] = shared.get(i), shared.get(parents[i])
            node["parent_conv_id"] = nodes[parents[i]]["conv_id"] if i and node["parent"] is None else None
        return pa.Table.from_batches(_batches(nodes, NODES))

    return each


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    Tables as for conversation_paths. A node's members are the conversations
    that begin with it. conv_id is the smallest of them and parent_conv_id that
    of the node one turn up; n_children and n_leaves count nodes one turn down
    and nodes without any in the subtree. saved_tokens are the words that need
    not be read again if members read each turn of the subtree once, and
    ends_sha256 is a digest of the members that end here. Without
    conversations there are no rows.
    """
    distinct = saved(distinct_paths(conversation_paths(turns, conversations)))
    shards = 1 + distinct.count() // PATHS_PER_SHARD
    ranged = saved(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()))
    bounds = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    common = [-1, *(shared_steps(bytes(a["last"]), bytes(b["first"])) for a, b in zip(bounds, bounds[1:], strict=False)), -1]
    before, after = ({row["shard"]: steps for row, steps in zip(bounds, depths, strict=False)} for depths in (common, common[1:]))

    parts = saved(ranged.groupBy("shard").applyInArrow(_grow(before, after), NODES))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    skeleton = saved(parts.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *sums))
    nodes = parts.where("node is null").drop("node").unionByName(skeleton.drop("node"), allowMissingColumns=True)
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))

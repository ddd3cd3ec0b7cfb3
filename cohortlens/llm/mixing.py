"""Mixing sources to target sizes by entropy balancing.

Among all ways to repeat or leave out documents that meet the target number of
words of every constraint, entropy balancing takes the one whose rates per word
stay closest to even. Its solution is exponential: a document's rate is the exponential of
the sum of its constraints' multipliers, up to the most copies allowed. The
multipliers are the optimum of a convex dual, found by Newton steps whose
gradient and curvature Spark sums over all documents. Rates then become whole
copies by passing each rounding error on to the next smaller document.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_BUCKET = 20_000


def count_words(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def constraint(column: str) -> Column:
    """Names the constraint a document falls under by its value of column, null included."""
    return F.to_json(F.struct(F.col(column).alias(column)))


def shared_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Shares total times the sum of sizes among sources by weight.

    Sources in order, null last, have the weights in turn. No target exceeds
    most times its source's size; what is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    rest, open_, targets = total * sum(sizes.values()), {*order}, {}
    while open_:
        each = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s] if full else each * weight[s])
        rest -= sum(most * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def _rate(multipliers: dict[str, float], most: float) -> Column:
    known = F.from_json(F.lit(json.dumps(multipliers)), "map<string,double>")
    tilt = F.aggregate("constraints", F.lit(0.0), lambda total, name: total + F.coalesce(known[name], F.lit(0.0)))
    return F.least(F.exp(tilt), F.lit(float(most)))


def balance(documents: DataFrame, targets: dict[str, float], most: float = 2.0, steps: int = 60,
            tolerance: float = 1e-9) -> dict[str, float]:
    """The multiplier of each constraint in targets.

    documents has constraints (array of names) and size. Constraints may
    overlap, as sources and languages do; if no rates meet all targets, the
    last step's compromise is returned. The driver solves one equation per
    constraint, so targets is a configuration, not data.

    Where all documents of a constraint are at the cap, the dual has no
    curvature and no Newton step leads back. So a step is halved while it takes
    a constraint there that wants less, or overshoots as far as it fell short.
    """
    cells = saved(documents.groupBy("constraints").agg(F.sum("size").alias("size")))
    names = list(targets)
    at = {name: i for i, name in enumerate(names)}
    want = np.array([targets[name] for name in names])
    scale = max(want.max(initial=0), 1.0)
    multipliers = np.full(len(names), 0.0 if most > 1 else math.log(most) - 1)
    step, slope = np.zeros(len(names)), 0.0
    for _ in range(steps):
        rated = cells.withColumn("rate", _rate(dict(zip(names, multipliers.tolist(), strict=True)), most))
        taken = F.col("size") * F.col("rate")
        pairs = rated.select("constraints", taken.alias("taken"), F.when(F.col("rate") < most, taken).otherwise(0.0).alias("slope"),
                             F.explode("constraints").alias("a")).select("a", "taken", "slope", F.explode("constraints").alias("b"))
        got, curve = np.zeros(len(names)), np.zeros((len(names), len(names)))
        for row in pairs.groupBy("a", "b").agg(F.sum("taken").alias("taken"), F.sum("slope").alias("slope")).collect():
            if row.a in at and row.b in at:
                curve[at[row.a], at[row.b]] = row.slope
                if row.a == row.b:
                    got[at[row.a]] = row.taken
        if np.abs(got - want).max(initial=0) <= tolerance * scale:
            break
        if step.any() and (step @ (got - want) > slope or ((got > want) & (np.diag(curve) == 0)).any()):
            step, slope = step / 2, slope / 2
            multipliers -= step
            continue
        step = np.clip(np.linalg.lstsq(curve, want - got, rcond=1e-12)[0], -2, 2)
        slope = step @ (want - got)
        multipliers += step
    return dict(zip(names, multipliers.tolist(), strict=True))


def _whole_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds copies: a rate rounded down or up, whichever keeps the words taken nearest to those wanted so far."""
    group, owed = None, 0.0
    for batch in batches:
        copies = []
        for bucket, names, size, rows, rate in zip(batch["bucket"], batch["names"], batch["size"], batch["rows"], batch["rate"], strict=True):
            if (bucket, names) != group:
                group, owed = (bucket, names), 0.0
            low = math.floor(rate)
            words = size * rows
            owed += (rate - low) * words
            more = owed >= words / 2 and rate > low if words else rate - low >= 0.5
            owed -= words * more
            copies.append(low + more)
        yield batch.assign(copies=copies)


def copies(documents: DataFrame, multipliers: dict[str, float], most: float = 2.0) -> DataFrame:
    """(doc_id, names, size, rows, rate, copies): how often the mix takes each document.

    documents has doc_id, constraints and size. Rows alike in all three are one
    unit that counts rows times. Documents are dealt into buckets by hash and
    rounded from the longest to the shortest, so what is left over in a bucket
    is about half its shortest document, and a rerun gives the same copies.
    """
    units = saved(documents.groupBy("doc_id", "constraints", "size").agg(F.count("*").alias("rows")))
    buckets = 1 + units.count() // DOCUMENTS_PER_BUCKET
    rated = units.select(F.pmod(F.xxhash64("doc_id", "constraints", "size"), F.lit(buckets)).alias("bucket"), "doc_id",
                         F.to_json("constraints").alias("names"), "size", "rows", _rate(multipliers, most).alias("rate"))
    return rated.repartition("bucket").sortWithinPartitions("bucket", "names", F.desc("size"), "doc_id").mapInPandas(
        _whole_copies, rated.schema.add("copies", "long")).drop("bucket")


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often to take each document so that sources reach shared_targets, and the sizes behind it.

    The first table is that of copies, the second (names, source_size, target).
    Without documents both are empty. Null sources are a source of their own.
    """
    sized = saved(docs.select(F.col("doc_id").cast("long"), "source", F.array(constraint("source")).alias("constraints"),
                              count_words().alias("size")))
    sources = sized.groupBy("source", F.to_json("constraints").alias("names"), F.col("constraints")[0].alias("name")).agg(
        F.sum("size").alias("size")).collect()
    targets = shared_targets({row.source: row["size"] for row in sources})
    multipliers = balance(sized, {row.name: targets[row.source] for row in sources})
    sizes = docs.sparkSession.createDataFrame([(row.names, row["size"], targets[row.source]) for row in sources],
                                              "names string, source_size long, target double")
    return copies(sized, multipliers), sizes


def mixed_documents(docs: DataFrame) -> DataFrame:
    """docs with each row repeated as often as the mix takes it, or left out."""
    taken, _ = mix_sources(docs)
    keyed = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.to_json(F.array(constraint("source"))).alias("names"), count_words().alias("size")).alias("key"))
    taken = taken.select(F.struct("doc_id", "names", "size").alias("key"), "copies").where("copies > 0")
    return keyed.join(taken, keyed["key"].eqNullSafe(taken["key"])).select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def mixing_report(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row, in words; taken counts repeats."""
    taken, sizes = mix_sources(docs)
    return taken.join(sizes, "names").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("row")).drop("row")

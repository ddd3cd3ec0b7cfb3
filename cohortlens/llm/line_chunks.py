"""Removal of passages of several lines that an earlier document holds.

Lines are hashed, and a hash that rolls over the hashes of two neighbouring
lines cuts a document behind every pair where it is divisible by LINES. Cuts
depend on nothing but the lines beside them, so a passage that moved to another
place or document is cut alike there, and its chunks are found again whole.

A chunk at the edge of a shared passage also holds lines from outside it. So
pairs of neighbouring lines are chunks of their own where no repeated chunk
covers them, which finds the rest of every shared passage.

A repeated chunk goes unless it is the first of its kind: that of the smallest
doc_id, then the highest up. Candidates meet by a 64-bit hash, and a chunk only
goes if its bytes equal those of the first one. Blank lines between two others
belong to a chunk and don't count as lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

#: Average number of lines in a chunk.
LINES = 4

#: What tells one document from another, in the order that decides which of them is first.
DOCUMENT = ["unnamed", "doc", "content"]


def _named(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    doc_id = F.col("doc_id").cast("long")
    return docs.select(F.struct("*").alias("row"), doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc"),
                       F.xxhash64(text).alias("content"), text.alias("text"))


def _passage(start: Column, end: Column) -> Column:
    return F.array_join(F.slice("lines", start + 1, end - start + 1), "\n")


def _chunk(start: Column, end: Column, cut: bool) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), F.xxhash64(_passage(start, end)).alias("hash"), F.lit(cut).alias("cut"))


def line_chunks(named: DataFrame) -> DataFrame:
    """(unnamed, doc, content, start, end, hash, cut) of all chunks of two or more lines.

    cut tells the chunks between two cuts from the pairs of neighbouring lines.
    Each step is a column of its own that later ones read several times, so
    Spark computes it once per row and not once per line.
    """
    filled = F.filter(F.transform("lines", lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    hashes = F.transform("filled", lambda i: F.xxhash64(F.get("lines", i)))
    rolled = F.transform("hashes", lambda own, i: F.shiftleft(F.get("hashes", i - 1), 1).bitwiseXOR(own))
    ends = F.filter(F.transform("rolled", lambda roll, i: F.when(
        (F.pmod(roll, F.lit(LINES)) == 0) | (i == F.size("rolled") - 1), i)), lambda i: i.isNotNull())
    between = F.transform("ends", lambda end, i: F.struct(
        F.get("filled", F.coalesce(F.get("ends", i - 1) + 1, F.lit(0))).alias("start"), F.get("filled", end).alias("end")))
    chunks = F.transform(F.filter("between", lambda chunk: chunk["start"] < chunk["end"]), lambda chunk: _chunk(chunk["start"], chunk["end"], True))
    pairs = F.transform(F.slice("filled", 2, F.size("filled")), lambda end, i: _chunk(F.get("filled", i), end, False))
    steps = {"lines": F.split("text", "\n", -1), "filled": filled, "hashes": hashes, "rolled": rolled, "ends": ends, "between": between}
    for name, step in steps.items():
        named = named.withColumn(name, step)
    # The outer form: for an inner one Spark would filter on a copy of every expression above.
    return named.select(*DOCUMENT, F.explode_outer(F.concat(chunks, pairs)).alias("chunk")).where("chunk is not null").select(*DOCUMENT, "chunk.*")


def _repeats(chunks: DataFrame) -> DataFrame:
    """The chunks that have an equal one before them, each with the place of the first."""
    placed = chunks.select("hash", F.struct(*DOCUMENT, "start", "end").alias("at"))
    first = placed.groupBy("hash").agg(F.count("*").alias("times"), F.min("at").alias("first")).where("times > 1").drop("times")
    return placed.join(first, "hash").where("at != first")


def repeated_chunks(named: DataFrame) -> DataFrame:
    """(hash, at, first, cut) of all chunks that stand earlier: those between cuts, then pairs of lines outside of them."""
    chunks = saved(line_chunks(named))
    whole = saved(_repeats(chunks.where("cut")))
    covered = whole.select(F.col("at").dropFields("start", "end").alias("document"), F.explode(F.sequence("at.start", F.col("at.end") - 1)).alias("start"))
    pairs = _repeats(chunks.where("not cut")).join(
        covered, (F.col("at").dropFields("start", "end") == covered["document"]) & (F.col("at.start") == covered["start"]), "left_anti")
    return whole.withColumn("cut", F.lit(True)).unionByName(pairs.withColumn("cut", F.lit(False)))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """docs with the same columns and rows, its texts without passages of several lines that stand earlier.

    Single lines are never removed, nor are null and empty texts changed. Equal
    texts that share a doc_id are one document here, and rows without a doc_id
    come last. A document may lose its whole text, which is then empty.
    """
    named = _named(docs)
    repeated = saved(repeated_chunks(named))
    wanted = repeated.groupBy("hash").agg(F.first("first").alias("first")).select("hash", "first.*").groupBy(*DOCUMENT).agg(
        F.collect_list(F.struct("hash", "start", "end")).alias("wanted"))
    sources = named.select(*DOCUMENT, "text").join(wanted, DOCUMENT).withColumn("lines", F.split("text", "\n", -1))
    firsts = sources.select(F.explode(F.transform("wanted", lambda chunk: F.struct(
        chunk["hash"].alias("hash"), _passage(chunk["start"], chunk["end"]).alias("passage")))).alias("first")).select("first.*").distinct()
    extra = repeated.join(firsts, "hash").groupBy(*(F.col(f"at.{name}").alias(name) for name in DOCUMENT)).agg(
        F.collect_list(F.struct("at.start", "at.end", "passage")).alias("extra"))
    joined = named.drop("text").join(extra, DOCUMENT, "left").withColumn(
        "lines", F.when(F.col("extra").isNotNull(), F.split(F.col("row.text").cast("string"), "\n", -1)))
    equal = F.filter("extra", lambda chunk: _passage(chunk["start"], chunk["end"]) == chunk["passage"])
    gone = F.flatten(F.transform(equal, lambda chunk: F.sequence(chunk["start"], chunk["end"])))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone), lambda i: F.get("lines", i))
    text = F.when(F.col("extra").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")

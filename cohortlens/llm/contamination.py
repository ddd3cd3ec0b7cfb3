"""Benchmark passages inside training documents, found by winnowing.

A window of ten words holds seven sequences of four words; the smallest of
their hashes is its fingerprint. Neighbouring windows mostly share theirs, so a
text keeps about one fingerprint for four words, and yet every window that
two texts share leaves the same fingerprint in both. Fingerprints of documents
meet those of the benchmark in a join; around each hit, windows are then
compared word by word, and neighbouring ones add up to the whole passage.

Everything is built from Spark's own functions. Each step over an array is a
column of its own, because later steps read it several times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

WINDOW = 10
SEQUENCE = 4
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text with A to Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), UPPER, LOWER), BETWEEN_WORDS, -1), "")


def count_words(text: str) -> Column:
    """How many words a text has; 0 for null."""
    parts = F.split(text, BETWEEN_WORDS, -1)
    return F.coalesce(F.size(F.array_remove(parts, "")), F.lit(0)).cast("long")


def merge_neighbours(df: DataFrame, column: str, width: int, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """df with each element of an array column merged with the width - 1 after it; the last ones have none and go.

    merge must not mind a value that counts twice, so a few doublings are enough.
    """
    done = 1
    while done < width:
        step = min(done, width - done)
        left = F.greatest(F.size(column) - step, F.lit(0))
        df = df.withColumn(column, F.zip_with(F.slice(column, 1, left), F.slice(column, step + 1, left), merge))
        done += step
    return df


def fingerprints(df: DataFrame, size: int, name: str) -> DataFrame:
    """df, which has words, with the fingerprint of every window of size words in column name."""
    sequence = min(SEQUENCE, size)
    start = df.withColumn(name, F.col("words") if sequence > 1 else F.transform("words", lambda word: F.xxhash64(word)))
    sequences = merge_neighbours(start, name, sequence, lambda a, b: F.xxhash64(a, b))
    return merge_neighbours(sequences, name, size - sequence + 1, lambda a, b: F.least(a, b))


def window_text(size: Column, start: Column) -> Column:
    """The words of a window, which can't hold a space, as one string."""
    return F.array_join(F.slice("words", start + 1, size), " ")


def winnowed(name: str, span: int) -> Column:
    """Fingerprints where they change, and again after span windows, the most that one can stand for; null elsewhere."""
    return F.transform(name, lambda value, i: F.when((i % span == 0) | (value != F.get(name, i - 1)), value))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(size, fingerprint, window, items) for every distinct window of the benchmark.

    An item of fewer words than WINDOW is one window of its own size; one
    without words has none. items holds the ids as strings.
    """
    items = saved(benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words")).where(F.size("words") > 0)
                  .withColumn("size", F.least(F.size("words"), F.lit(WINDOW))))
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    parts = benchmark.sparkSession.createDataFrame([], "size int, fingerprint long, window string, item string")
    for size in sizes:
        own = fingerprints(items.where(F.col("size") == size), size, "fingerprints")
        found = F.transform("fingerprints", lambda value, i: F.struct(value.alias("fingerprint"), window_text(F.col("size"), i).alias("window")))
        parts = parts.unionByName(own.select("size", F.explode(found).alias("own"), "item").select("size", "own.*", "item"))
    return saved(parts.groupBy("size", "fingerprint", "window").agg(F.collect_set("item").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, passages, items) for every row of docs.

    passages are the places of document words that lie in a window of the
    benchmark, as (start, end) in words, end exclusive, sorted and apart from
    each other. items are the benchmark's ids, as strings and sorted, whose
    windows occur. Both are empty for a clean, empty or null text. An item
    without an id marks passages but isn't listed.
    """
    # Rows alike in id and text share their result, and rows of one id with different texts don't mix.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).select(
        "*", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("digest"))
    windows = benchmark_windows(benchmark)
    sizes = [row["size"] for row in windows.select("size").distinct().orderBy("size").collect()]
    known = windows.select("size", "fingerprint").distinct()

    split = texts.select("doc", "digest", words("text").alias("words"))
    hits = docs.sparkSession.createDataFrame([], "doc long, digest long, size int, start int")
    for size in sizes:
        kept = winnowed("prints", size - min(SEQUENCE, size) + 1)
        placed = fingerprints(split, size, "prints").select("doc", "digest", F.posexplode(kept).alias("start", "fingerprint")).where("fingerprint is not null")
        hits = hits.unionByName(placed.join(known.where(F.col("size") == size), "fingerprint").select("doc", "digest", "size", "start"))
    hits = saved(hits.groupBy("doc", "digest").agg(F.collect_set(F.struct("size", "start")).alias("hits")))

    near = F.flatten(F.transform("hits", lambda hit: F.transform(
        F.sequence(hit["start"], F.least(hit["start"] + hit["size"] - F.least(hit["size"], F.lit(SEQUENCE)), F.size("words") - hit["size"])),
        lambda start: F.struct(start.alias("start"), hit["size"].alias("size")))))
    compared = F.transform("near", lambda at: F.struct(
        at["start"].alias("start"), at["size"].alias("size"), window_text(at["size"], at["start"]).alias("window")))
    candidates = texts.join(hits, ["doc", "digest"]).withColumn("words", words("text")).withColumn(
        "near", F.array_distinct(near)).select("doc", "digest", F.explode(compared).alias("own")).select("doc", "digest", "own.*")
    found = candidates.join(windows.select("size", "window", "items"), ["size", "window"]).groupBy("doc", "digest").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))

    nothing = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def join_up(passages: Column, own: Column) -> Column:
        last = F.get(passages, F.size(passages) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], own["end"]).alias("end"))
        apart = (F.size(passages) == 0) | (last["end"] < own["start"])
        return F.when(apart, F.concat(passages, F.array(own))).otherwise(
            F.concat(F.slice(passages, 1, F.greatest(F.size(passages) - 1, F.lit(0))), F.array(longer)))

    passages = found.select("doc", "digest", "items", F.aggregate("places", nothing, join_up).alias("passages"))
    counted = texts.select("doc_id", "doc", "digest", count_words("text").alias("n_words"))
    return counted.join(passages, ["doc", "digest"], "left").select(
        "doc_id", "n_words", F.coalesce("passages", nothing).alias("passages"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))

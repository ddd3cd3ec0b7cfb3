"""Near-duplicate documents by SimHash fingerprints at most three bits apart.

Links are found by ball hashing that meets in the middle. Every fingerprint
emits itself and its one-bit variants; fingerprints that meet on a variant
differ in at most two bits, so neighbours in a variant's sorted group are
linked without comparing pairs. A link of exactly three bits matters only
where it joins two components found so far. Three changed bits leave five of a
fingerprint's eight bytes alone, so only fingerprints that share five bytes
with another component emit the wider half: one-bit variants if they have an
even number of bits, two-bit variants if odd. Work grows with the number of
distinct fingerprints, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import saved
from cohortlens.llm.words import LOWER, SPACES, Words, find_words, text_blocks, windows, xxh64

MAX_BITS = 3

#: For each byte, its eight bits in eight bytes, so that sums of up to 255 of them can't overflow.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).copy().view(np.uint64)[:, 0]


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, its words joined by one space, and the text each belongs to."""
    size = words.end - words.start
    keep = ~SPACES[words.data]
    keep[words.end] = True
    data = words.data[keep]
    data[SPACES[data]] = 0x20
    place = np.cumsum(size + 1) - size - 1
    first, count, text = windows(words.first, length)
    last = first + count - 1
    return xxh64(data, place[first], place[last] + size[last] - place[first]), text


def majority_bits(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the bits set in over half of its hashes; zero without hashes."""
    out = np.zeros(texts, np.uint64)
    if not len(hashes):
        return out
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(begin, len(hashes)))
    part = np.flatnonzero((np.arange(len(hashes)) - np.repeat(begin, count)) % 255 == 0)
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(SPREAD[octets[:, i]], part) for i in range(8)], axis=1)
    ones = np.add.reduceat(sums.view(np.uint8).astype(np.int64), np.searchsorted(part, begin), axis=0)
    out[text[begin]] = np.packbits(ones * 2 > count[:, None], axis=1).view(">u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) for every document, ignoring the case of ASCII letters.

    A text with fewer words than a shingle is one shingle; a text without
    words, or null, has fingerprint zero.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                hashes, text = shingle_hashes(find_words(block.column("text"), fold=LOWER), shingle)
                bits = majority_bits(hashes, text, block.num_rows)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, fingerprint long")


def _masks(flips: int) -> Column:
    values = np.array([sum(1 << i for i in bits) for bits in combinations(range(64), flips)], np.uint64).view(np.int64)
    return F.lit(values.tolist())


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def links_within_two(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart."""
    variants = prints.select("fingerprint", F.explode(F.concat(_masks(0), _masks(1))).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return variants.select(F.col("fingerprint").alias("a"), previous.alias("b")).where("b is not null").distinct().where(_close("a", "b"))


def links_of_three(prints: DataFrame) -> DataFrame:
    """Links (a, b) of three bits between the components (fingerprint, root) found so far."""
    same = np.array([sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 5)], np.uint64).view(np.int64)
    shared = prints.select("*", F.posexplode(F.lit(same.tolist())).alias("which", "mask")).select(
        "fingerprint", "root", "which", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("octets"))
    group = Window.partitionBy("which", "octets")
    rivals = shared.select("fingerprint", F.min("root").over(group).alias("low"), F.max("root").over(group).alias("high")).where(
        "low != high").select("fingerprint").distinct()
    odd = F.bit_count("fingerprint") % 2
    variants = rivals.select("fingerprint", odd.alias("odd"), F.explode(F.when(odd == 0, _masks(1)).otherwise(_masks(2))).alias("mask")).select(
        "fingerprint", "odd", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    first = F.first(F.struct("odd", "fingerprint")).over(Window.partitionBy("variant").orderBy("odd", "fingerprint"))
    met = variants.select("fingerprint", first.alias("centre")).where("centre.odd = 0 and centre.fingerprint != fingerprint")
    return met.select(F.col("fingerprint").alias("a"), F.col("centre.fingerprint").alias("b")).distinct().where(_close("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of docs.

    component_id is the smallest doc_id reachable over links of at most three
    differing bits, the document's own included. Texts without words share
    fingerprint zero and are linked. A null doc_id takes part and is never the
    smallest unless its whole component has none.
    """
    printed = saved(fingerprints(docs, shingle))
    prints = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    near = saved(connected_components(links_within_two(prints)))

    def rooted(components: DataFrame) -> DataFrame:
        return prints.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint"))

    far = links_of_three(rooted(near))
    roots = rooted(connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(far)))
    smallest = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return printed.join(roots.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """docs without its near-duplicates: of each component the row with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays. Rows without a doc_id can't be
    told apart and all stay.
    """
    kept = near_duplicates(docs, shingle).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))

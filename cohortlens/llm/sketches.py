"""Text fingerprints that keep every shingle hash below a fixed threshold.

The share of shingles kept is the same for every text, so a sketch grows with
its text, sketches of parts merge by union, and a short text can be recognised
inside a much longer one. A text with no hash below the threshold keeps its
smallest one. A fingerprint is the kept hashes in ascending order, each as
twelve hexadecimal digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import BLOCK_BYTES, find_words, window_hashes, windows, word_hashes

SHINGLE = 5
KEPT = 1 / 8
BITS = 48
DOCUMENTS_PER_TASK = 5000


def sketch(texts: list[str]) -> list[np.ndarray]:
    """The kept hashes of each text, ascending and distinct; none for a text without words."""
    words = find_words(pa.array(texts, pa.string()))
    start, size, text = windows(words.first, SHINGLE)
    hashes = window_hashes(word_hashes(words), start, size, SHINGLE) >> np.uint64(64 - BITS)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.diff(text, prepend=-1) != 0
    new = first | (np.diff(hashes, prepend=np.uint64(0)) != 0)
    keep = first | (new & (hashes < np.uint64(KEPT * 2**BITS)))
    return np.split(hashes[keep], np.searchsorted(text[keep], np.arange(1, len(texts))))


def fingerprint(hashes: np.ndarray) -> str:
    """The hashes as text."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BITS // 8:].tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of shingles common to both texts among those of either; 1 for two texts without words."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deals docs into ranges of falling doc_id, each followed by the first row of the range below.

    Returns doc_id, text, range and follows (true for that extra row), sorted
    within partitions. The lowest range is followed by the very first row. Null
    ids come last, equal ids in the order of a hash of their texts.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("key"))
    ranges = 1 + rows.count() // DOCUMENTS_PER_TASK
    shares = [i / ranges for i in range(ranges)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0] or [0], np.int64))[1:]

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy()).astype(np.int32))

    ranged = rows.withColumn("range", range_of("key"))
    heads = sorted(tuple(row) for row in ranged.groupBy("range").agg(F.max("key")).collect())
    above = {key: heads[(i + 1) % len(heads)][0] for i, (_, key) in enumerate(heads)}
    keys, follows = np.array([key for _, key in heads], np.int64), np.array([above[key] for _, key in heads], np.int32)

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, key.to_numpy()).astype(np.int32)
        at = np.minimum(np.searchsorted(keys, key.to_numpy()), max(len(keys) - 1, 0))
        return pd.Series([[o, follows[i]] if keys[i] == k else [o] for o, i, k in zip(own, at, key, strict=True)])

    dealt = rows.select("doc_id", "text", "key", F.posexplode(places("key")).alias("follows", "range"))
    return dealt.repartition(len(cuts) + 1, "range").sortWithinPartitions("range", "follows", F.desc("key"), F.xxhash64("text")).select(
        "doc_id", "text", "range", F.col("follows").cast("boolean").alias("follows"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of about BLOCK_BYTES at a time, with one more text: that of the next document."""
    ids, texts, size, last, ended = [], [], 0, None, True
    for batch in batches:
        for doc_id, text, place, follows in zip(*(batch.column(i) for i in range(4)), strict=True):
            place, text = place.as_py(), text.as_py()
            if place != last:
                ids, texts, size, last, ended = [], [], 0, place, False
            if ended:
                continue
            if texts and (follows.as_py() or size > BLOCK_BYTES):
                yield ids, [*texts, text]
                ids, texts, size = [], [], 0
            if follows.as_py():
                ended = True
            else:
                ids.append(doc_id.as_py())
                texts.append(text)
                size += len(text)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the same text with its last third replaced.

    The replacement is the beginning of the next document in falling order of
    doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint and the likeness of the fingerprint to that of the edited
    text (near_edited) and of the next document (near_next). Null texts count as empty.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _runs(batches):
            edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for text, after in zip(texts, texts[1:], strict=False)]
            own, other = sketch(texts), sketch(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                "fingerprint": [fingerprint(h) for h in own[:-1]], "edited_fingerprint": [fingerprint(h) for h in other],
                "near_edited": [likeness(a, b) for a, b in zip(own, other, strict=False)],
                "near_next": [likeness(a, b) for a, b in zip(own, own[1:], strict=False)]})

    return with_next(docs).mapInArrow(each, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")

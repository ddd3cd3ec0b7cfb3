"""Removal of word sequences that an earlier document already holds.

A repeat of 13 words always covers a whole block of 7 if one of the two texts
is cut into blocks of 7. So every document's non-overlapping blocks form an
index, and every rolling window of 7 words of every document probes it. Around
the hits, matches are extended to full length: only there are windows of 13
words compared between documents, and overlapping ones join to maximal repeats.

Hashes travel between tasks in arrays, one for each range of hash values, so
memory per task is bounded and a shuffled window costs a few bytes. Answers
return in one row for each batch of texts that asked. A passage
in very many documents is sent once for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import SPACES, Words, find_words, text_blocks, window_hashes, windows, word_hashes

WINDOW = 13
ANCHOR = (WINDOW + 1) // 2
BYTES_PER_RANGE = 12_000_000
#: Documents without an id count as later than all others.
LAST = 2**63 - 1

ENTRIES = "place int, batch long, docs array<long>, counts array<int>, hashes binary"


def _runs(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a sorted column and how many rows each has."""
    begin = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, int)
    return docs[begin], np.diff(np.append(begin, len(docs)))


def deal(docs: np.ndarray, hashes: np.ndarray, ranges: int, batch: int, all_sure: bool) -> Iterator[tuple]:
    """Rows of ENTRIES for distinct pairs of document and hash from one batch.

    Of each hash only the pair with the smallest document goes to the task for
    its range. The others are repeats for certain; with all_sure the smallest
    is then one too. They get a negative place, one of many that batches are spread over.
    """
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1]) if len(hashes) else np.zeros(0, bool)
    distinct = new | np.append(True, docs[1:] != docs[:-1])[:len(docs)]
    docs, hashes, new = docs[distinct], hashes[distinct], new[distinct]
    sure = ~new
    if all_sure:
        sure[:-1] |= ~new[1:]
    place = (hashes.astype(np.float64) / 2.0**(8 * hashes.itemsize) * ranges).astype(np.int64)
    for chosen, at in ((new, np.minimum(place, ranges - 1)), (sure, np.full(len(place), -1 - batch % ranges))):
        own = np.flatnonzero(chosen)
        own = own[np.lexsort((hashes[own], docs[own], at[own]))]
        for part in np.split(own, np.flatnonzero(np.diff(at[own])) + 1):
            if len(part):
                yield int(at[part[0]]), batch, *_runs(docs[part]), hashes[part].tobytes()


def _entries(rows: Iterator[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    kinds = {"place": pa.int32(), "batch": pa.int64(), "docs": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "hashes": pa.binary()}
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds.values(), strict=True)], list(kinds))


def _unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Batch, document and hash of every entry."""
    hashes = [np.frombuffer(row.as_buffer(), kind) for row in table["hashes"]]
    docs = np.repeat(table["docs"].combine_chunks().flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy())
    return np.repeat(table["batch"].to_numpy(), [len(part) for part in hashes]), docs, np.concatenate(hashes)


def _meet(kind: type, later: Callable) -> Callable[[pa.Table], pa.Table]:
    """For one range, the entries that later picks, in one row for each batch they came from."""

    def each(table: pa.Table) -> pa.Table:
        batch, docs, hashes = _unpack(table, kind)
        if table["place"][0].as_py() >= 0:
            order = np.lexsort((docs, hashes))
            order = order[later(docs[order], hashes[order])]
            batch, docs, hashes = batch[order], docs[order], hashes[order]
        order = np.lexsort((docs, batch))
        begin = np.append(0, np.cumsum(_runs(batch[order])[1]))
        return _entries((0, int(batch[part[0]]), *_runs(docs[part]), hashes[part].tobytes()) for part in (
            order[a:b] for a, b in zip(begin, begin[1:], strict=False)))

    return each


def _by_document(kind: type) -> Callable[[pa.Table], pa.Table]:
    """All hashes found for each document of a batch."""

    def each(table: pa.Table) -> pa.Table:
        _, docs, hashes = _unpack(table, kind)
        order = np.argsort(docs, kind="stable")
        docs, counts = _runs(docs[order])
        parts = np.split(hashes[order], np.cumsum(counts)[:-1])
        return pa.table({"doc": docs, "found": pa.array([part.tobytes() for part in parts], pa.binary())})

    return each


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group of equal neighbours, and where the groups begin."""
    new = np.append(True, values[1:] != values[:-1])
    return np.cumsum(new) - 1, np.flatnonzero(new)


def anchored(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Windows that several documents have, one of them as a block; the lowest bit marks blocks."""
    group, begin = _groups(hashes >> np.uint32(1))
    several = np.minimum.reduceat(docs, begin) < np.maximum.reduceat(docs, begin)
    return (several & (np.bitwise_or.reduceat(hashes & np.uint32(1), begin) > 0))[group]


def repeated(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Windows that a smaller document has too."""
    group, begin = _groups(hashes)
    return docs > docs[begin][group]


def _hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, size, text = windows(words.first, width, whole_if_short=False)
    return start, window_hashes(word_hashes(words), start, size, width), text


def _anchor_hashes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, 32-bit hash with an even lowest bit, and text of every window of ANCHOR words."""
    start, hashes, text = _hashes(words, ANCHOR)
    return start, (hashes >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE), text


def _holds(text: np.ndarray, hashes: np.ndarray, found: pa.Array, ignored: int = 0) -> np.ndarray:
    """Whether each window's hash is among those found for its text, but for this many of the lowest bits."""
    shift = hashes.dtype.type(ignored)
    hashes = hashes >> shift
    marks = [np.frombuffer(b"".join(parts.as_py() or ()), hashes.dtype) >> shift for parts in found]
    out = np.zeros(len(hashes), bool)
    begin = np.searchsorted(text, np.arange(len(found) + 1))
    for i, mark in enumerate(marks):
        if len(mark):
            out[begin[i]:begin[i + 1]] = np.isin(hashes[begin[i]:begin[i + 1]], mark)
    return out


def _cover(start: np.ndarray, width: int, words: int) -> np.ndarray:
    """Which words lie in a window of this width that begins at one of start."""
    edge = np.zeros(words + width + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + width, -1)
    return np.cumsum(edge)[:words] > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): texts without the words of repeated windows.

    A word goes if a window of WINDOW words that covers it also begins in a
    document with a smaller doc_id, judged on the texts as given. What is left
    is joined by single spaces. Null texts have no words, rows without doc_id
    count as the last document, and rows that share one don't affect each other.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // BYTES_PER_RANGE

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = find_words(block["text"])
                start, hashes, text = _anchor_hashes(words)
                ids = block["doc"].to_numpy()
                blocks = ((start - words.first[text]) % ANCHOR == 0).astype(np.uint32)
                yield from _entries(deal(ids[text], hashes | blocks, ranges, next(numbers), all_sure=True)).to_batches()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = find_words(block["text"])
                start, hashes, text = _anchor_hashes(words)
                hit = _holds(text, hashes, block["found"], ignored=1)
                near = np.zeros(len(words.start) + WINDOW, bool)
                near[:len(words.start)] = _cover(np.maximum(start[hit] - (WINDOW - ANCHOR), 0), WINDOW - ANCHOR + 1, len(words.start))
                start, hashes, text = _hashes(words, WINDOW)
                ids = block["doc"].to_numpy()
                yield from _entries(deal(ids[text[near[start]]], hashes[near[start]], ranges, next(numbers), all_sure=False)).to_batches()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = find_words(block["text"])
                start, hashes, text = _hashes(words, WINDOW)
                gone = _cover(start[_holds(text, hashes, block["found"])], WINDOW, len(words.start))
                edge = np.zeros(len(words.data) + 1, np.int8)
                edge[words.start[~gone]] += 1
                edge[words.end[~gone] + 1] -= 1
                data = np.where(SPACES[words.data], np.uint8(0x20), words.data)
                left = data[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()
                sizes = np.append(0, np.cumsum((words.end - words.start + 1) * ~gone))[words.first]
                yield pa.RecordBatch.from_arrays([
                    block["doc"], pa.array([left[a:max(a, b - 1)].decode() for a, b in zip(sizes, sizes[1:], strict=False)], pa.string()),
                    pa.array(np.diff(words.first)), pa.array(np.diff(np.append(0, np.cumsum(gone))[words.first]))], ["doc", "text", "n_words", "n_removed"])

    def told(entries: DataFrame, kind: type, later: Callable) -> DataFrame:
        """texts with the hashes found for each document."""
        met = entries.groupBy("place").applyInArrow(_meet(kind, later), ENTRIES).groupBy("batch").applyInArrow(
            _by_document(kind), "doc long, found binary")
        return texts.join(met.groupBy("doc").agg(F.collect_list("found").alias("found")), "doc", "left").select("doc", "text", "found")

    hits = told(texts.mapInArrow(probe, ENTRIES), np.uint32, anchored)
    repeats = told(hits.where("found is not null").mapInArrow(extend, ENTRIES), np.uint64, repeated)
    return repeats.mapInArrow(remove, "doc long, text string, n_words long, n_removed long").select(
        F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"), "text", "n_words", "n_removed")

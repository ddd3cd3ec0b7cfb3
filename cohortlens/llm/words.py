"""Words, word windows and their hashes for a whole Arrow text column at a time.

Everything here works on the bytes of many texts at once, so a task needs no
Python loop over words. Words are maximal runs of bytes outside a separator
set; by default the separators are the space and the characters 0x09 to 0x0D.
A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)
#: Everything but ASCII letters and the bytes of non-ASCII characters.
NOT_LETTERS = ~(np.isin(np.arange(256) | 32, np.arange(97, 123)) | (np.arange(256) >= 128))

BLOCK_BYTES = 1 << 21
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges in data; words of text i are first[i] to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about BLOCK_BYTES of text each, or one longer text."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // BLOCK_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(size)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """The words of each text; fold maps bytes, for example to lower case."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")[0].as_buffer()
    data = np.append(np.frombuffer(joined, np.uint8), np.uint8(10))
    if fold is not None:
        data = fold[data]
    edge = np.diff((~separators[data]).astype(np.int8), prepend=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    begins = np.concatenate([[0], np.cumsum(size + 1)])
    return Words(data, start, end, np.searchsorted(start, begins))


def join_words(words: Words, kept: np.ndarray) -> list[str]:
    """Each text's kept words, as read from data, joined by single spaces."""
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start[kept]] += 1
    edge[words.end[kept] + 1] -= 1
    data = np.where(SPACES[words.data], np.uint8(0x20), words.data)
    left = data[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()
    ends = np.append(0, np.cumsum((words.end - words.start + 1) * kept))[words.first]
    return [left[a:max(a, b - 1)].decode() for a, b in zip(ends, ends[1:], strict=False)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes; equal words have equal hashes everywhere."""
    size = words.end - words.start
    if not len(size):
        return np.zeros(0, np.uint64)
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    power = np.cumprod(np.full(size.max(), BASE, np.uint64))
    value = BYTE_VALUES[words.data[place + np.repeat(words.start, size)]] * power[place]
    return mix(np.add.reduceat(value, first))


def windows(first: np.ndarray, width: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of width consecutive words inside one text.

    Returns each window's first word, its number of words and its text. A text
    with fewer words is one shorter window, or has none.
    """
    count = np.diff(first)
    per_text = np.maximum(count - width + 1, (count > 0) if whole_if_short else 0)
    text = np.repeat(np.arange(len(count)), per_text)
    start = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text]
    return start, np.minimum(count[text], width), text


def window_hashes(hashes: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """One hash for the word sequence of each window, depending on the order and number of words."""
    padded = np.append(hashes, np.zeros(width, np.uint64))
    short = size.min(initial=width) < width
    total = size.astype(np.uint64)
    for i in range(width):
        word = padded[start + i]
        total = total * BASE + (np.where(i < size, word, np.uint64(0)) if short else word)
    return mix(total)


def xxh64(data: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte ranges of one buffer; ranges of 32 bytes and more go to the xxhash library."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    fours = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    h = np.uint64(seed) + p5 + size.astype(np.uint64)
    for lane in range(3):
        rows = np.flatnonzero(size >= 8 * lane + 8)
        h[rows] = turn(h[rows] ^ (turn(eights[start[rows] + 8 * lane] * p2, 31) * p1), 27) * p1 + p4
    rows = np.flatnonzero(size & 4)
    h[rows] = turn(h[rows] ^ (fours[start[rows] + (size[rows] & ~7)].astype(np.uint64) * p1), 23) * p2 + p3
    for last in range(3):
        rows = np.flatnonzero((size & 3) > last)
        h[rows] = turn(h[rows] ^ (padded[start[rows] + (size[rows] & ~3) + last].astype(np.uint64) * p5), 11) * p1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h ^= h >> np.uint64(32)
    buffer = memoryview(np.ascontiguousarray(data))
    for i in np.flatnonzero(size >= 32):
        h[i] = xxhash.xxh64_intdigest(buffer[start[i]:start[i] + size[i]], seed)
    return h

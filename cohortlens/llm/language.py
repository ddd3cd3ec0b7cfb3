"""The language of each text, by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a
text's UTF-8 bytes; each keeps its highest response, and a softmax layer turns
those into a probability per language. The network is trained in NumPy on a
bounded sample of labelled texts and then reads every window of every text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.words import text_blocks

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256


class Network(NamedTuple):
    """kernels: for each width and byte of a filter, its weight for each byte value and filter."""

    languages: list[str]
    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo divisor: a split of documents that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About most rows of each label at most, the same in every run, chosen by a hash of doc_id."""
    counts = {row[0]: row[1] for row in rows.groupBy(F.col(label).cast("string")).count().collect()}
    shares = F.from_json(F.lit(json.dumps({k: most / n for k, n in counts.items()})), "map<string,double>")
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < shares[F.col(label).cast("string")])


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in rows of WINDOW, the last of each padded with zeros, and the rows per text."""
    rows = np.array([-(-len(text) // WINDOW) for text in texts], np.int64)
    padded = b"".join(text.ljust(n * WINDOW, b"\0") for text, n in zip(texts, rows.tolist(), strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), rows


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4, batch: int = 128,
          rate: float = 0.01, seed: int = 0) -> Network:
    """Fits the network with Adam; equal input gives an equal network."""
    rng = np.random.default_rng(seed)
    kernels = [rng.normal(0, 0.1, (width, 256, FILTERS)) for width in WIDTHS]
    weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages)))
    values = [*kernels, weights, np.zeros(len(languages))]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for begin in range(0, len(order), batch):
            x = windows[order[begin:begin + batch]].astype(np.int64)
            pooled, peaks = [], []
            for width, kernel in zip(WIDTHS, kernels, strict=True):
                response = sum(kernel[i][x[:, i:WINDOW - width + 1 + i]] for i in range(width))
                peaks.append(response.argmax(axis=1))
                pooled.append(response.max(axis=1))
            pooled = np.concatenate(pooled, axis=1)
            error = _softmax(np.maximum(pooled, 0) @ weights + values[-1])
            error[np.arange(len(x)), labels[order[begin:begin + batch]]] -= 1
            error /= len(x)
            back = (error @ weights.T) * (pooled > 0)
            slopes = [np.zeros_like(kernel) for kernel in kernels]
            for k, width in enumerate(WIDTHS):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(width):
                    byte = np.take_along_axis(x, peaks[k] + i, axis=1)
                    np.add.at(slopes[k][i], (byte, np.arange(FILTERS)), own)
            step += 1
            for value, slope, mean, square in zip(values, [*slopes, np.maximum(pooled, 0).T @ error, error.sum(axis=0)], means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(languages, kernels, weights, values[-1])


class Reader:
    """Applies a network quickly: a filter's responses to two bytes are looked up at once."""

    def __init__(self, network: Network) -> None:
        self.network = network
        two, three, four = (kernel.astype(np.float32) for kernel in network.kernels)
        self.tables = self.pair(*two), self.pair(*three[:2]), three[2], self.pair(*four[:2]), self.pair(*four[2:])

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first[:, None] + second[None]).reshape(65536, FILTERS)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        two, three, third, four, last = self.tables
        pooled = np.empty((len(windows), FILTERS * 3), np.float32)
        for begin in range(0, len(windows), 64):
            x = windows[begin:begin + 64].astype(np.intp)
            pairs = x[:, :-1] * 256 + x[:, 1:]
            pooled[begin:begin + 64] = np.concatenate([
                two.take(pairs, axis=0).max(axis=1),
                (three.take(pairs[:, :-1], axis=0) + third.take(x[:, 2:], axis=0)).max(axis=1),
                (four.take(pairs[:, :-2], axis=0) + last.take(pairs[:, 2:], axis=0)).max(axis=1)], axis=1)
        return _softmax(np.maximum(pooled, 0) @ self.network.weights + self.network.bias)


def train_on(docs: DataFrame, most: int = 1500) -> Network | None:
    """Trains on up to about most labelled texts of each language, four windows of each.

    Rows without text, letters, lang or doc_id don't count; None if none are left.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang").where(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    begin = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.substring(
        "text", (F.length("text") * i / 4).cast("int") + 1, F.lit(WINDOW)))
    sample = bounded_sample(rows, "lang", most).select("lang", "doc_id", F.explode(F.array_distinct(begin)).alias("part"))
    parts = sorted((row.lang, row.doc_id, row.part) for row in sample.collect())
    if not parts:
        return None
    languages = sorted({lang for lang, _, _ in parts})
    windows, rows = byte_windows([part.encode()[:WINDOW] for _, _, part in parts])
    return train(windows, np.repeat([languages.index(lang) for lang, _, _ in parts], rows), languages)


def identify(docs: DataFrame, network: Network | None, carried: Column | None = None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row: the likeliest language and its mean probability over the text.

    A null text or one without letters is UNDETERMINED with score 0, as is every text without a network.
    carried, an expression over docs, is returned unchanged in a column of that name.
    """
    kept = ["doc_id"] if carried is None else ["carried", "doc_id"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network) if network else None
        for batch in batches:
            for block in text_blocks(batch, "text"):
                texts = pc.if_else(block["known"], block["text"], "").cast(pa.binary()).to_pylist() if reader else [b""] * block.num_rows
                windows, rows = byte_windows(texts)
                best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                read = np.flatnonzero(rows)
                if len(read):
                    filled = (windows != 0).sum(axis=1, keepdims=True)
                    begin = np.cumsum(rows[read]) - rows[read]
                    total = np.add.reduceat(reader.probabilities(windows) * filled, begin, axis=0)
                    chance = total / np.maximum(np.add.reduceat(filled, begin), 1)
                    best[read] = np.array(network.languages, object)[chance.argmax(axis=1)]
                    score[read] = np.minimum(chance.max(axis=1), 1)
                yield pa.RecordBatch.from_arrays([*(block[name] for name in kept), pa.array(best, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    known = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("known")
    extra = [] if carried is None else [carried.alias("carried")]
    rows = docs.select(*extra, F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), known)
    schema = StructType(rows.schema.fields[:len(kept)]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(each, schema)


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): a third of the documents is held out of training."""
    part = remainder("doc_id", 3)
    predicted = identify(docs, train_on(docs.where(part != 1)))
    return predicted.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def label_languages(docs: DataFrame) -> DataFrame:
    """docs with the predicted language in lang, without the texts whose language can't be told.

    Those are null texts and texts without a letter. All other columns and rows stay as they are.
    """
    labelled = identify(docs, train_on(docs), carried=F.struct("*"))
    return labelled.where(F.col("lang_pred") != UNDETERMINED).select(F.col("carried").withField("lang", F.col("lang_pred")).alias("carried")).select("carried.*")

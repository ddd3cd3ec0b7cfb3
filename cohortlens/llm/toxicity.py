"""Toxicity scores that don't depend on which group of people a text names.

A logistic model over the words a text contains is trained on a bounded sample
of labelled documents. For each sample text that names a group, the identity
terms are swapped for others of their kind, and the square of the change in
score is added to the loss. Naming a group therefore can't raise a score by
itself, and neutral mentions are not taken for abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.language import bounded_sample, remainder
from cohortlens.llm.storage import saved
from cohortlens.llm.words import LOWER, NOT_LETTERS, find_words, text_blocks, word_hashes

SLOTS = 1 << 20

#: Terms for groups of people; a term is swapped for the others on its line.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist atheist catholic protestant",
    "muslims christians jews hindus buddhists atheists catholics protestants",
    "black white asian latino african european arab indigenous",
    "woman man girl boy", "women men girls boys", "she he", "her his",
    "gay straight lesbian bisexual transgender heterosexual",
    "immigrant refugee foreigner citizen", "immigrants refugees foreigners citizens",
    "disabled blind deaf autistic", "old young elderly",
)


class Model(NamedTuple):
    """weights: by word slot; a text's score is the logistic of bias plus the weights of its distinct words."""

    weights: np.ndarray
    bias: float


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word, ignoring case and punctuation, and the text it is in."""
    words = find_words(texts, NOT_LETTERS, LOWER)
    return (word_hashes(words) % np.uint64(SLOTS)).astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(words.first))


def identity_swaps() -> dict[int, list[int]]:
    """For the slot of each identity term, the slots of the terms it is swapped for."""
    lines = [word_slots(pa.array([line]))[0].tolist() for line in IDENTITY_TERMS]
    return {slot: [other for other in line if other != slot] for line in lines for slot in line}


def word_sets(texts: DataFrame) -> DataFrame:
    """(toxic, slots): the distinct word slots of each text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                slots, text = word_slots(block["text"])
                both = np.unique(text * SLOTS + slots)
                ends = np.searchsorted(both, np.arange(block.num_rows + 1) * SLOTS)
                yield pa.RecordBatch.from_arrays([block["toxic"], pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(both % SLOTS, pa.int32()))], ["toxic", "slots"])

    return texts.select("text", F.col("toxic").cast("int")).mapInArrow(each, "toxic int, slots array<int>")


def fit(texts: list[np.ndarray], toxic: np.ndarray, telling: int = 4096, penalty: float = 1.0, sparsity: float = 0.5,
        steps: int = 400) -> Model:
    """Trains on each text's distinct word slots.

    Only the telling words whose share differs most between the classes, in
    standard errors, and identity terms get a weight. Both classes count the
    same in total. Steps are those of proximal gradient descent with a safe
    step width per word.
    """
    size = np.array([len(slots) for slots in texts])
    slot, text = np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64), np.repeat(np.arange(len(texts)), size)
    swaps = identity_swaps()
    present = np.bincount(slot, minlength=SLOTS)
    share = np.bincount(slot, toxic[text], SLOTS) / max(toxic.sum(), 1) - np.bincount(slot, 1 - toxic[text], SLOTS) / max((1 - toxic).sum(), 1)
    error = np.sqrt(np.maximum(present, 1) / len(texts) * (1 / max(toxic.sum(), 1) + 1 / max((1 - toxic).sum(), 1)))
    chosen = np.union1d(np.argsort(-np.abs(share) / error, kind="stable")[:telling], list(swaps))
    at = np.full(SLOTS, -1)
    at[chosen] = np.arange(len(chosen))
    kept = at[slot] >= 0
    word, row = at[slot[kept]], text[kept]

    swapped, change, pair = [], [], 0  # one pair for each way to swap a term of a text
    for own in np.flatnonzero(np.isin(slot, list(swaps))):
        for other in swaps[slot[own]]:
            swapped += [at[slot[own]], at[other]]
            change += [-1.0, 1.0]
            pair += 1
    swapped, change, pairs = np.array(swapped, np.int64), np.array(change), np.repeat(np.arange(pair), 2)

    words = len(chosen)
    counts = np.array([max((1 - toxic).sum(), 1), max(toxic.sum(), 1)])
    weight = (len(texts) / 2 / counts)[toxic.astype(int)]
    spread = weight * (np.bincount(row, minlength=len(texts)) + 1.0)
    curve = 0.25 * np.bincount(word, spread[row], words) + 4 * penalty * np.bincount(swapped, minlength=words)
    weights, bias = np.zeros(words), 0.0
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(steps):
        score = 1 / (1 + np.exp(-(ahead_bias + np.bincount(row, ahead[word], len(texts)))))
        error = weight * (score - toxic)
        slope = np.bincount(word, error[row], words)
        if pair:
            slope += 2 * penalty * np.bincount(swapped, change * np.bincount(pairs, change * ahead[swapped])[pairs], words)
        step = ahead - slope / np.maximum(curve, 1e-9)
        new = np.sign(step) * np.maximum(np.abs(step) - sparsity / np.maximum(curve, 1e-9), 0)
        new_bias = ahead_bias - error.sum() / (0.25 * spread.sum())
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, ahead_bias = new + (pace - 1) / faster * (new - weights), new_bias + (pace - 1) / faster * (new_bias - bias)
        weights, bias, pace = new, new_bias, faster
    table = np.zeros(SLOTS, np.float32)
    table[chosen] = weights
    return Model(table, float(bias))


def train_on(docs: DataFrame, labels: DataFrame, most: int = 6000) -> Model | None:
    """Trains on about most labelled documents of either class at most; None without any label.

    A document with several labels is toxic if one of them says so. Null
    labels, null ids and labels without a document don't count.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    sample = saved(bounded_sample(known, "toxic", most))
    rows = word_sets(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).join(sample, "doc_id")).toPandas()
    if rows.empty:
        return None
    return fit([np.asarray(slots) for slots in rows["slots"]], rows["toxic"].to_numpy(float))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score, predicted) for every row of docs.

    A text without known words, an empty or a null one gets the model's base
    rate; without a model every score is 0.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                chance = np.zeros(block.num_rows)
                if model:
                    slots, text = word_slots(block["text"])
                    telling = np.flatnonzero(model.weights[slots])
                    both = np.unique(text[telling] * SLOTS + slots[telling])
                    total = np.bincount(both // SLOTS, model.weights[both % SLOTS], block.num_rows)
                    chance = 1 / (1 + np.exp(-(model.bias + total)))
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, score double, predicted int")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted); a fifth of the documents is held out of training."""
    held_out = remainder("doc_id", 5) == 0
    return score(docs, train_on(docs, labels.where(~held_out))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")

"""Token sequences of a fixed length, packed from whole documents.

Documents become token ids and, if longer than a sequence, pieces. Each task
then packs its pieces online: a fixed number of sequences is open, a bitset
keyed by free space finds the fullest one that still has room, and when one
too many would be open the fullest closes.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

#: How byte-level BPE vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The splitter searches whitespace backwards and gives up on runs of about a million characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

PIECES_PER_TASK = 100_000


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers JSON file, in an encoder several times as fast.

    Such files write a byte that isn't a printable Latin-1 character as one
    from U+0100 on. A token's id is also its merge rank.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, however long its runs of whitespace are.

    The splitter takes such a run as one piece, but leaves its last character
    to a word that follows. Long runs are cut out by that rule.
    """
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")]) if parts else encoding.encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its text's ids and end_id; a null text counts as empty. Only
    one longer than capacity is cut, into pieces of that length after a first
    one that takes the rest. tokenizer is a JSON file that workers can read;
    by default byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    ids_crc32 covers the ids as little-endian unsigned 32-bit numbers.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                rows, texts = [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = np.append(encode(encoding, text.as_py() or ""), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    if with_ids:
                        texts.append(ids.astype(np.int32))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                if with_ids:
                    # Pieces follow each other as the ids do.
                    ends = np.cumsum([0, *(row[3] for row in rows)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(texts))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


class OpenSequences:
    """At most limit open sequences of one capacity."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit, self.count, self.made = capacity, limit, 0, 0
        self.rooms = 0  # bit r is set while a sequence with room for r tokens is open
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        self.count -= 1
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and the piece's offset in it."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.made
            self.made += 1
        if left := room - length:
            if self.count == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.count += 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, capacity: int = 1024, open_sequences: int = 4096) -> DataFrame:
    """pieces with the sequence_id each is packed into and its offset there.

    Every length must be from 1 to capacity. Sequences are gapless from 0.
    Tasks get about PIECES_PER_TASK pieces, so that the sequences left partly
    filled at a task's end are few beside the full ones. Each packs its longest
    pieces first, and the short ones fill what they leave. No pieces, no rows.

    Only the columns that decide a place are sorted and packed; all others, such
    as token ids, wait where they are and meet their place at the end.
    """
    deciding = ["length", "doc_id", "piece"]
    waiting = "ids" in pieces.columns
    pieces = saved(pieces.withColumn("_row", F.monotonically_increasing_id()) if waiting else pieces)
    tasks = 1 + pieces.count() // PIECES_PER_TASK

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = OpenSequences(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([places.place(length) for length in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    packed = pieces.select("_row", *deciding) if waiting else pieces
    schema = packed.schema.add("sequence_id", "long").add("offset", "long")
    packed = packed.repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(each, schema)
    if not waiting:
        return packed
    # The places are the small side: each task holds its share of them, and the pieces stream by unsorted.
    return pieces.join(packed.drop(*deciding).hint("shuffle_hash"), "_row").drop("_row")


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document's pieces, with their token ids if asked for, packed into sequences of at most capacity tokens."""
    return pack(token_pieces(docs, capacity, tokenizer=tokenizer, with_ids=with_ids), capacity)

"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run of period q and four or more repeats holds three periods of places whose
word is the same q places on. So for each q it is enough to look at a grid of
places with half that distance: a run's first grid point starts a long match
between the text and itself moved by q. The match's length is a longest common
extension (LCE). Most end within a few words; the rest are looked up.

For the lookup only the suffixes at places whose number modulo 13 is in a
difference cover are sorted. For any two places there is a distance below 13 at
which both are in the cover, so after comparing a few words directly the
extension is a range minimum over the sorted suffixes' common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import SPACES, Words, find_words, join_words, text_blocks

#: Any difference modulo MODULUS is one between two members of COVER.
MODULUS = 13
COVER = np.array([0, 1, 3, 9])
#: Words of a run at least, and its length in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Grid points looked up at once.
AT_ONCE = 500_000


def _distances() -> np.ndarray:
    """For the remainders of two places, how far on both are in COVER."""
    ahead = np.arange(MODULUS)
    covered = np.isin((np.arange(MODULUS)[:, None] + ahead) % MODULUS, COVER)
    return (covered[:, None] & covered[None]).argmax(axis=2)


DISTANCES = _distances()


def _names(*keys: np.ndarray) -> np.ndarray:
    """Ranks of equal or different keys, in their order; keys are non-negative and below 2**31."""
    combined = keys[0].astype(np.int64)
    for key in keys[1:]:
        combined = (combined << 32) | key
    return np.unique(combined, return_inverse=True)[1]


class Extensions:
    """Answers how many words from two places on are equal. The sequence must end in MODULUS different words of its own."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.sequence = sequence
        places = np.arange(len(sequence) - MODULUS)
        self.places = places[np.isin(places % MODULUS, COVER)]
        self.sample = np.full(len(sequence), -1)
        self.sample[self.places] = np.arange(len(self.places))
        names = _names(sequence[self.places])
        for step in range(1, MODULUS):
            names = _names(names, sequence[self.places + step])
        # Doubling: suffixes that agree in a length and, that length on, in another.
        self.levels = [(MODULUS, names)]
        while len(names) and names.max() + 1 < len(names):
            length = self.levels[-1][0]
            names = _names(names, self._after(names, self.places + length))
            self.levels.append((2 * length, names))
        order = np.argsort(names)
        self.rank = np.empty(len(names), np.int64)
        self.rank[order] = np.arange(len(names))
        self.minima = [self._common(order[:-1], order[1:])]
        while 2 ** len(self.minima) <= len(self.minima[0]):
            half, last = 2 ** (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _after(self, names: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The names of sampled places, counted from 1; 0 beyond the end."""
        inside = places < len(self.sequence) - MODULUS
        return np.where(inside, names[self.sample[np.where(inside, places, self.places[0])]] + 1, 0)

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words of two sampled suffixes each, by the levels they agree in and then word by word."""
        a, b = self.places[a], self.places[b]
        found = np.zeros(len(a), np.int64)
        for length, names in reversed(self.levels):
            same = self._after(names, a + found)
            found += length * ((same > 0) & (same == self._after(names, b + found)))
        return found + self._compare(a + found, b + found, np.full(len(a), MODULUS))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words of two places each, up to most."""
        found, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(open_):
            at = found[open_]
            open_, at = open_[at < most[open_]], at[at < most[open_]]
            open_ = open_[self.sequence[a[open_] + at] == self.sequence[b[open_] + at]]
            found[open_] += 1
        return found

    def equal_words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of equal words from there on."""
        distance = DISTANCES[a % MODULUS, b % MODULUS]
        found = self._compare(a, b, distance)
        on = np.flatnonzero(found == distance)
        low, high = np.sort([self.rank[self.sample[a[on] + distance[on]]], self.rank[self.sample[b[on] + distance[on]]]], axis=0)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            found[on[own]] += np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - 2**k])
        return found


def _grid(period: int) -> tuple[int, int]:
    """Distance of the grid points of a period, and the equal words that follow a run's first one at least."""
    matches = max(LEAST_PERIODS * period, LEAST_WORDS) - period
    step = max(1, matches // 2)
    return step, matches - step + 1


def _candidates(sequence: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods at which the next few words are the same one period on."""
    points, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // LEAST_PERIODS + 1):
        step, least = _grid(period)
        moved = sequence[period::step]
        same = np.flatnonzero(sequence[::step][:len(moved)] == moved) * step
        for ahead in range(1, min(least, 4)):
            same = same[same + period + ahead < len(sequence)]
            same = same[sequence[same + ahead] == sequence[same + period + ahead]]
        points.append(same)
        periods.append(np.full(len(same), period))
    return np.concatenate(points), np.concatenate(periods)


def _runs_from(extensions: Extensions, point: np.ndarray, period: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Start, length and period of the runs whose first grid point is one of point; begin is where its text begins."""
    step, least = np.array([_grid(q) for q in range(int(period.max()) + 1)]).T
    found = extensions.equal_words(point, point + period)
    long = found >= least[period]
    point, period, begin, found = point[long], period[long], begin[long], found[long]
    # A match that begins at the grid point before or earlier belongs to that one.
    before = point - step[period]
    low, high = np.maximum(before, begin), point
    while (low < high).any():
        middle = (low + high) // 2
        reaches = (middle == high) | (extensions.equal_words(middle, middle + period) >= point - middle)
        low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
    length = point + period + found - high
    whole = (high > before) & (length >= np.maximum(LEAST_PERIODS * period, LEAST_WORDS))
    return np.stack([high, length, period])[:, whole]


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, sorted. texts are arrays of word numbers below 2**30.

    A run is a stretch whose smallest period is the given one, that no
    neighbouring word extends, and that is LEAST_PERIODS periods and
    LEAST_WORDS words long at least.
    """
    size = np.array([len(text) for text in texts], np.int64)
    longest = int(size.max(initial=0))
    # A word of its own behind each text keeps matches inside it.
    begin = np.cumsum(size + 1) - size - 1
    sequence = np.concatenate([part for i, text in enumerate(texts) for part in (text, [2**30 + i])] or [np.zeros(0, np.int64)]).astype(np.int64)
    point, period = _candidates(sequence, longest)
    owner = np.searchsorted(begin, point, side="right") - 1
    inside = point + period < (begin + size)[owner]
    point, period, owner = point[inside], period[inside], owner[inside]

    # The lookup is built for the texts that need it.
    asked = np.unique(owner)
    if not len(asked):
        return tuple(np.zeros((4, 0), np.int64))
    shift = np.zeros(len(texts), np.int64)
    shift[asked] = np.cumsum(size[asked] + 1) - size[asked] - 1
    ends = 2**30 + len(texts) + np.arange(MODULUS)
    extensions = Extensions(np.concatenate([*(sequence[begin[i]:begin[i] + size[i] + 1] for i in asked), ends]))
    point = point - begin[owner] + shift[owner]
    parts = [_runs_from(extensions, point[i:i + AT_ONCE], period[i:i + AT_ONCE], shift[owner[i:i + AT_ONCE]]) for i in range(0, len(point), AT_ONCE)]
    start, length, period = np.concatenate(parts, axis=1)
    owner = asked[np.searchsorted(shift[asked], start, side="right") - 1]
    runs = np.stack([owner, start - shift[owner], length, period])
    # A stretch also has the multiples of its period.
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    first = np.append(True, (np.diff(runs[:3]) != 0).any(axis=0))[:runs.shape[1]]
    return tuple(runs[:, first])


def _word_numbers(words: Words) -> np.ndarray:
    """Equal numbers for equal words."""
    size = words.end - words.start
    offsets = np.append(0, np.cumsum(size)).astype(np.int64)
    letters = words.data[~SPACES[words.data]]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) for every row of docs.

    runs is an array of (start, length, period) in words, sorted by start and
    period. text is what is left when of every run only its first period stays
    and words are joined by single spaces. Words in any other run stay only if
    no run drops them. Null texts have no words.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = find_words(block["text"])
                text, start, length, period = find_runs(np.split(_word_numbers(words), words.first[1:-1]))
                edge = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edge, words.first[text] + start + period, 1)
                np.add.at(edge, words.first[text] + start + length, -1)
                kept = np.cumsum(edge[:-1]) == 0
                runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
                offsets = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.ListArray.from_arrays(offsets, runs), pa.array(join_words(words, kept), pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")

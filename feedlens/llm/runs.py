"""Find and collapse periodic runs: stretches of text in which the same words come round again and again.

All suffixes of a text are sorted by doubling: first by one word, then by two, four,
and so on. At each length the text is covered with blocks of that many words, and a
block's equal blocks stand side by side in the order. A wavelet tree over the order
tells where the block occurs next. If that is no further away than the block is long,
the occurrences in the neighbouring window form a progression, and its step is the
smallest period of the stretch between them. Neighbouring blocks with the same step
belong to one run, whose ends are then found word by word.

Every period is looked for with the shortest blocks that are at least as long, so a
run is found once, and all lengths together take little more than one pass each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8

#: A run holds its period at least this many times and has at least so many words.
LEAST_POWER = 4
LEAST_WORDS = 6

_RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"


class WaveletTree:
    """A sequence of numbers below 2**bits, split bit by bit, that finds the next larger number in any range."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(values) // 64 * 8 + 8, np.uint8)
            packed[: -(-len(values) // 8)] = np.packbits(ones, bitorder="little")
            packed = packed.view(np.uint64)
            counts = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            self.levels.append((bit, packed, counts - np.bitwise_count(packed), len(values) - int(counts[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` numbers have the level's bit."""
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each query the smallest number in ``values[low:high]`` that is larger than ``above``; -1 if there is none."""
        limit, smaller, a, b = above + 1, np.zeros(len(above), np.int64), low, high
        for bit, packed, before, zeros in self.levels:
            ones_a, ones_b = self._ones(packed, before, a), self._ones(packed, before, b)
            right = (limit >> bit & 1).astype(bool)
            smaller += np.where(right, (b - a) - (ones_b - ones_a), 0)
            a, b = np.where(right, zeros + ones_a, a - ones_a), np.where(right, zeros + ones_b, b - ones_b)
        found, rank, a, b = np.zeros(len(above), np.int64), smaller.copy(), low, high
        for bit, packed, before, zeros in self.levels:
            ones_a, ones_b = self._ones(packed, before, a), self._ones(packed, before, b)
            left = (b - a) - (ones_b - ones_a)
            right = rank >= left
            rank -= np.where(right, left, 0)
            found |= right.astype(np.int64) << bit
            a, b = np.where(right, zeros + ones_a, a - ones_a), np.where(right, zeros + ones_b, b - ones_b)
        return np.where(smaller < high - low, found, -1)


def sorted_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The order of the suffixes, and for each length the blocks that occur more than once: (length, starts, low, high).

    A block's equal blocks are ``order[low:high]``. Blocks begin at every multiple of half
    their length. Lengths are powers of two, up to half of ``longest``, and suffixes are
    compared as far as that.
    """
    n, length, found = len(words), 1, []
    order = np.argsort(words, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], np.diff(words[order]) != 0]))
    sizes = np.diff(np.append(begins, n))
    rank, size = np.empty(n, np.int64), np.zeros(n, np.int64)
    rank[order], size[begins] = np.repeat(begins, sizes), sizes
    open_ = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    while len(open_) and 2 * length <= longest:
        at = order[open_]
        starts = np.sort(at[at % max(1, length // 2) == 0])
        found.append((length, starts, rank[starts], rank[starts] + size[rank[starts]]))
        following = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + following
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        begins = np.flatnonzero(np.concatenate([[True], np.diff(key) != 0]))
        sizes = np.diff(np.append(begins, len(key)))
        order[open_], rank[at], size[open_[begins]] = at, np.repeat(open_[begins], sizes), sizes
        open_ = open_[np.repeat(sizes, sizes) > 1]
        length *= 2
    return order, found


def _agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words, up to ``most``, are the same from a and from b on, forwards (step 1) or backwards (-1)."""
    ahead = np.arange(most) * step
    a, b = a[:, None] + ahead, b[:, None] + ahead
    inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(words))
    same = inside & (words[a.clip(0, len(words) - 1)] == words[b.clip(0, len(words) - 1)])
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, ordered by start and period.

    words: an id per word; rows: the text that each word belongs to, in ascending order.
    Runs never cross from one text to the next.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    words = utf8.mix(words ^ utf8.mix(rows.astype(np.uint64) + np.uint64(1)))  # no word of one text equals one of another
    begins = np.flatnonzero(np.concatenate([[True], np.diff(rows) != 0]))
    first = np.repeat(begins, np.diff(np.append(begins, len(rows))))
    longest = int((np.arange(len(rows)) - first).max()) + 1
    order, blocks = sorted_blocks(words, longest)
    tree = WaveletTree(order - first[order], longest.bit_length() + 1)
    runs = [np.zeros((3, 0), np.int64)]
    for length, at, low, high in blocks:
        period = tree.successor(low, high, at - first[at]) - (at - first[at])
        fits = (2 * period > length) & (period <= length)
        if not fits.any():
            continue
        at, period, step = at[fits], period[fits], max(1, length // 2)
        by = np.lexsort((at, period))
        at, period = at[by], period[by]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(period) != 0) | (np.diff(at) != step)]))
        last = np.append(new[1:], len(at)) - 1
        start, end, period = at[new], at[last] + length + period[new], period[new]
        enough = np.maximum(LEAST_WORDS, LEAST_POWER * period)
        maybe = end - start + 2 * step >= enough  # a run ends less than one step beyond its outermost blocks
        start, end, period, enough = start[maybe], end[maybe], period[maybe], enough[maybe]
        start = start - _agreeing(words, start - 1, start - 1 + period, -1, step)
        end = end + _agreeing(words, end, end - period, 1, step)
        runs.append(np.stack([start, end, period])[:, end - start >= enough])
    start, end, period = np.concatenate(runs, axis=1)
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def _collapse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        kept, found, counts = [], [np.zeros((3, 0), np.int64)], [np.zeros(0, np.int64)]
        for block in utf8.blocks(batch):
            begins, ends = utf8.spans(utf8.NOT_SPACE[block.data], block.offsets)
            rows, n_rows = utf8.rows_of(begins, block.offsets), len(block.offsets) - 1
            start, end, period = find_runs(utf8.byte_hashes(block.data, begins, ends), rows)
            first = np.searchsorted(rows, np.arange(n_rows + 1))
            covered = np.zeros(len(rows) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, end, -1)
            stays = np.cumsum(covered[:-1]) == 0
            for row in range(n_rows):
                words = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().split()
                own = stays[first[row] : first[row + 1]]
                kept.append(b" ".join(words if own.all() else compress(words, own.tolist())))
            row = rows[start] if len(start) else start
            found.append(np.stack([start - first[row], end - start, period]))
            counts.append(np.bincount(row, minlength=n_rows))
        places = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(places), runs)
        yield pa.StructArray.from_arrays([runs, pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Add a column ``periodic``: runs, and the text without their repetitions. All rows and other columns stay.

    documents: ``text``. Words are separated by ASCII white space. A run is a stretch of at
    least 6 words that holds its smallest period at least 4 times and can't be made longer;
    ``runs`` lists start, length and period of each, in words, by start and period. ``text``
    keeps the first period of every run and all words outside of runs, with single spaces
    between them. A word goes if any run repeats it. A null or empty text has no runs and
    leaves an empty text; equal rows are judged alike. An input column ``periodic`` is replaced.
    """
    return documents.withColumn("periodic", arrow_udf(_collapse, _RUNS)("text"))

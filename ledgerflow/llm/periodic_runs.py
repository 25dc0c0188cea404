"""Periodic runs of words, found on a grammar of the texts.

A text that loops repeats a stretch of words over and over. Re-Pair first turns
the word ids of a batch of texts into rules: the most frequent pairs of
neighbours become symbols, then pairs of those, until each text is one symbol.
A run lies inside some symbol and across the border of its two halves, so
looking for runs there once for each rule is enough, however often the symbol
occurs. The runs found are copied to all its places, and parts of longer runs
dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import mixed, pair_codes, text_stretches, word_codes

#: A run repeats its period so many times, and has so many words, at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Longer periods are found by where the next run of this many words is.
GRAM = 6
WORDS_AT_ONCE = 500_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Reader:
    """Word ids read in one direction, with the next place of each run of ``GRAM`` words in its text."""

    def __init__(self, codes: np.ndarray, following: np.ndarray):
        self.codes, self.following = codes, following

    def shared(self, a: int, b: int, end: int) -> int:
        """How many words from ``a`` on equal those from ``b`` on, the latter before ``end``."""
        done, step = 0, 32
        while b + done < end:
            upto = min(step, end - b - done)
            differ = self.codes[a + done:a + done + upto] != self.codes[b + done:b + done + upto]
            first = int(differ.argmax())
            if differ[first]:
                return done + first
            done, step = done + upto, 4 * step
        return done

    def may_repeat(self, at: np.ndarray, end: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether a stretch of at most ``most`` words can occur at ``at`` twice in a row before ``end``."""
        most = np.minimum(most, (end - at) // 2)
        found = np.zeros(len(at), dtype=bool)
        last = len(self.codes) - 1
        for period in range(1, GRAM):
            able = period <= most
            second, close = np.minimum(at + period, last), np.minimum(at + 2 * period - 1, last)
            found |= able & (self.codes[at] == self.codes[second]) & (
                self.codes[np.minimum(at + period - 1, last)] == self.codes[close])
        if len(self.following):
            found |= self.following[np.minimum(at, len(self.following) - 1)] - at <= most
        return found

    def repeats(self, at: int, end: int, most: int) -> Iterator[tuple[int, int]]:
        """Stretches that occur at ``at`` twice in a row: their length, and how far the text goes on repeating.

        Multiples of a shorter such length are left out: text that repeats after
        ``period`` words for ``more`` words has no other least period up to ``more``.
        """
        most, least = min(most, (end - at) // 2), 1
        for period in range(1, min(GRAM - 1, most) + 1):
            if period >= least:
                more = self.shared(at, at + period, end)
                least = max(period, more) + 1
                if more >= period:
                    yield period, more
        place = int(self.following[at]) if at < len(self.following) else end
        while place - at <= most:
            if place - at >= max(least, GRAM):
                more = self.shared(at, place, end)
                least = max(place - at, more) + 1
                if more >= place - at:
                    yield place - at, more
            place = int(self.following[place])


def _readers(codes: np.ndarray, text: np.ndarray) -> tuple[Reader, Reader]:
    """The words read forwards and backwards."""
    size = len(codes)
    grams = max(0, size - GRAM + 1)
    far = 4 * size + GRAM
    following, before = np.full(grams, far), np.full(grams, -far)
    if grams:
        two = pair_codes(codes[:-1], codes[1:])
        three = pair_codes(two[:-1], codes[2:])
        six = pair_codes(pair_codes(three[:-3], three[3:]), text[:grams])
        again = np.flatnonzero((np.bincount(six)[six] > 1) & (text[:grams] == text[GRAM - 1:]))
        order = again[np.argsort(six[again], kind="stable")]
        same = six[order[1:]] == six[order[:-1]]
        following[order[:-1][same]] = order[1:][same]
        before[order[1:][same]] = order[:-1][same]
    return Reader(codes, following), Reader(codes[::-1], grams - 1 - before[::-1])


def _chosen_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours to join, none sharing a symbol: those more frequent than the pairs that they overlap.

    Returns where each pair starts and a whole number for it, equal for equal pairs.
    """
    together = text[1:] == text[:-1]
    pairs = pair_codes(symbols[:-1], symbols[1:])
    count = np.bincount(pairs[together], minlength=pairs.max() + 1).astype(np.uint64)
    # Equally frequent pairs are ordered at random, but alike everywhere.
    weight = (count << np.uint64(32)) + (mixed(np.arange(1, len(count) + 1, dtype=np.uint64)) >> np.uint64(32))
    weights = np.where(together, weight[pairs], np.uint64(0))
    # A word repeated in a row gives a stretch of equal pairs, of which every other one is taken.
    first = np.flatnonzero(np.concatenate([[True], weights[1:] != weights[:-1]]))
    tops = np.concatenate([[0], weights[first], [0]]).astype(np.uint64)
    highest = (tops[1:-1] > tops[:-2]) & (tops[1:-1] > tops[2:])
    sizes = np.diff(np.append(first, len(weights)))
    offset = np.arange(len(weights)) - np.repeat(first, sizes)
    at = np.flatnonzero(np.repeat(highest, sizes) & (offset % 2 == 0))
    return at, pairs[at]


def _across(forwards: Reader, backwards: Reader, start: int, border: int, end: int) -> set[tuple[int, int, int]]:
    """Start, end and period of the runs in ``start`` to ``end`` that cross the border."""
    size, most = len(forwards.codes), (end - start) // LEAST_REPEATS
    found = set()
    # Half of a run or more lies on one side, where its period fits twice.
    for period, more in forwards.repeats(border, end, most):
        back = backwards.shared(size - border - period, size - border, size - start)
        found.add((border - back, border + period + more, period))
    for period, more in backwards.repeats(size - border, size - start, most):
        ahead = forwards.shared(border - period, border, end)
        found.add((border - period - more, border + ahead, period))
    return {(a, b, p) for a, b, p in found if b - a >= max(LEAST_WORDS, LEAST_REPEATS * p)}


def find_runs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, end and period of every run of words, one row each, in order of start and period.

    ``codes`` are the words of several texts, which end at ``ends``.
    """
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    if len(codes) < LEAST_WORDS:
        return np.empty((0, 3), dtype=np.int64)
    forwards, backwards = _readers(codes, text)
    symbols, starts, next_symbol = codes, np.arange(len(codes)), int(codes.max()) + 1
    found = []
    while len(symbols) > 1:
        at, pair = _chosen_pairs(symbols, text[starts])
        if not len(at):
            break
        limits = np.append(starts, len(codes))
        rules, sample = np.unique(pair, return_index=True)
        start, border, end = (limits[at[sample] + i] for i in range(3))
        most = (end - start) // LEAST_REPEATS
        able = (end - start >= LEAST_WORDS) & (
            forwards.may_repeat(border, end, most)
            | backwards.may_repeat(len(codes) - border, len(codes) - start, most))
        runs = [(rule, a - s, b - s, p) for rule, s, m, e in zip(*(x[able].tolist() for x in (rules, start, border, end)))
                for a, b, p in _across(forwards, backwards, s, m, e)]
        if runs:
            rule, *run = np.array(runs).T
            order = np.argsort(pair, kind="stable")
            left, right = (np.searchsorted(pair[order], rule, side) for side in ("left", "right"))
            copies = right - left
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            place = starts[at[order[np.repeat(left, copies) + nth]]]
            a, b, p = (np.repeat(x, copies) for x in run)
            found.append(np.stack([place + a, place + b, p], axis=1))
        symbols = symbols.copy()
        symbols[at] = next_symbol + pair
        next_symbol += int(pair.max()) + 1
        kept = np.ones(len(symbols), dtype=bool)
        kept[at + 1] = False
        symbols, starts = symbols[kept], starts[kept]
    return _whole_runs(np.concatenate(found)) if found else np.empty((0, 3), dtype=np.int64)


def _whole_runs(runs: np.ndarray) -> np.ndarray:
    """Without parts of other runs of the same period."""
    start, end, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    reach = np.maximum.accumulate(end + period * (int(end.max()) + 1))
    whole = np.concatenate([[True], reach[1:] > reach[:-1]])
    runs = np.stack([start, end, period], axis=1)[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, words in text_stretches(batches, 1, WORDS_AT_ONCE):
        codes, ends = word_codes(words)
        runs = find_runs(codes, ends)
        of_text = np.searchsorted(ends, runs[:, 0], side="right")
        cuts = np.searchsorted(of_text, np.arange(len(words) + 1))
        lists, texts = [], []
        for i, kept in enumerate(words):
            first = int(ends[i]) - len(kept)
            here = [(a - first, b - first, p) for a, b, p in runs[cuts[i]:cuts[i + 1]].tolist()]
            lists.append([{"start": a, "length": b - a, "period": p} for a, b, p in here])
            if here:
                stays = np.ones(len(kept), dtype=bool)
                for a, b, p in here:
                    stays[a + p:b] = False
                kept = [kept[k] for k in np.flatnonzero(stays).tolist()]
            texts.append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(lists, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text of every document.

    A run is a longest possible stretch of six words or more that repeats its
    first ``period`` words, the fewest possible, four times or more. ``runs``
    lists them by ``start`` (the number of the word, from 0) and ``period``,
    with their ``length`` in words. The collapsed text has each run's first
    period only, with one space between words. Texts are taken whole; null and
    empty ones have no run and an empty text. Repeated rows stay, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    asked = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    runs = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return asked.mapInArrow(_collapse, asked.select("doc_id", F.lit(None).cast(runs).alias("runs"),
                                                    F.lit("").alias("collapsed")).schema)

"""Find stretches of text that repeat with a short period, and keep one period of each.

A stretch with period q agrees with itself q words on, so it shows wherever two words q apart start equal strings.  For
each q only every 2q-th word needs a look, which makes n log n looks at a text of n words.  How far two places agree
comes from a difference cover: of every 13 suffixes four are sorted, chosen so that any two places reach sorted ones
after the same few words.  Those words are compared one by one, and the rest is the smallest common prefix between
neighbours in the sorted order, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmatch.llm.documents import portions, text_bytes
from tillmatch.session import ship_by_value

ship_by_value(__name__)

PERIODS = 4
LEAST_WORDS = 6
# Differences of these residues give every residue modulo 13.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
# SHIFT[a, b] words after places with residues a and b, both are in the cover.
SHIFT = np.array([[min(d for d in range(CYCLE) if (a + d) % CYCLE in COVER and (b + d) % CYCLE in COVER)
                   for b in range(CYCLE)] for a in range(CYCLE)])


class CommonPrefixes:
    """How many words agree from two places of a sequence on.  Its last word must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        places = np.arange(len(words))
        places = places[np.isin(places % CYCLE, COVER)]
        self.sample = np.full(len(words), -1)
        self.sample[places] = np.arange(len(places))
        rank, levels = self._sorted(places)
        self.rank = np.full(len(words), -1)
        self.rank[places] = rank
        order = places[np.argsort(rank)]
        self.table = [self._neighbours(order[:-1], order[1:], levels)]
        reach = 1
        while 2 * reach < len(order):
            self.table.append(np.minimum(self.table[-1][:-reach], self.table[-1][reach:]))
            reach *= 2

    def _sorted(self, places: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Rank of the suffix at each place, and the ranks by the first 13, 26, 52, ... words.  Only ties are sorted again."""
        _, rank, size = np.unique(self.words[places], return_inverse=True, return_counts=True)
        rank = (np.cumsum(size) - size)[rank]
        levels, length = [], 1
        while True:
            order = np.argsort(rank, kind="stable")
            ranked = rank[order]
            same = ranked[1:] == ranked[:-1]
            tied = order[np.r_[same, False] | np.r_[False, same]]
            if length % CYCLE == 0:
                levels.append((length, rank))
            if not len(tied):
                return rank, levels
            # tied suffixes agree so far, so neither has reached the last word
            follow = places[tied] + length
            second = self.words[follow] if length < CYCLE else rank[self.sample[follow]]
            by = np.lexsort((second, rank[tied]))
            first, second = rank[tied][by], second[by]
            starts = np.r_[True, first[1:] != first[:-1]]
            steps = starts | np.r_[True, second[1:] != second[:-1]]
            at = np.arange(len(by))
            head = np.maximum.accumulate(np.where(starts, at, 0))
            part = np.maximum.accumulate(np.where(steps, at, 0))
            rank = rank.copy()
            rank[tied[by]] = first + part - head
            length = length + 1 if length < CYCLE else 2 * length

    def _neighbours(self, one: np.ndarray, other: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Words that suffixes next to each other in the order have in common."""
        common = np.zeros(len(one), np.int64)
        for length, rank in reversed(levels):
            same = rank[self.sample[one + common]] == rank[self.sample[other + common]]
            common[same] += length
        open_ = np.arange(len(one))
        while len(open_):
            at = common[open_]
            open_ = open_[self.words[one[open_] + at] == self.words[other[open_] + at]]
            common[open_] += 1
        return common

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words that agree from ``one`` and from ``other`` on, two different places each."""
        shift = SHIFT[one % CYCLE, other % CYCLE]
        common = np.zeros(len(one), np.int64)
        open_ = np.flatnonzero(shift > 0)
        agree = shift == 0
        while len(open_):
            at = common[open_]
            open_ = open_[self.words[one[open_] + at] == self.words[other[open_] + at]]
            common[open_] += 1
            done = common[open_] == shift[open_]
            agree[open_[done]] = True
            open_ = open_[~done]
        one, other = self.rank[(one + shift)[agree]], self.rank[(other + shift)[agree]]
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(high - low)[1] - 1
        least = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            least[here] = np.minimum(self.table[k][low[here]], self.table[k][high[here] - (1 << k)])
        common[agree] += least
        return common


def looks(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places on the grid of each period of each text, with the period and the start of the text."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    counts = (sizes[text] - period - 1) // (2 * period) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) >> 20)) + 1
    for some in np.split(np.arange(len(text)), cuts):
        n = counts[some]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        each, start = np.repeat(period[some], n), np.repeat(starts[text[some]], n)
        yield start + 2 * each * step, each, start


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in texts of the given sizes, by start and then period.

    ``words`` are numbers from 0 on, text after text.  A run has at least ``LEAST_WORDS`` words and four periods.
    """
    n_words = int(words.max(initial=-1)) + 1
    # a word of its own after each text, which ends all agreement
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends = starts + sizes
    joined = np.zeros(len(words) + len(sizes) + CYCLE, np.int64)
    joined[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = words
    joined[ends] = n_words + np.arange(len(sizes))
    place, period, start = [], [], []
    for at, q, first in looks(sizes, starts):
        # a run reaches from its first look over what these words need at least
        need = np.maximum(LEAST_WORDS, PERIODS * q) - 3 * q
        for step in range(CYCLE):
            fits = (joined[at + step] == joined[at + q + step]) | (step >= need)
            at, q, first, need = at[fits], q[fits], first[fits], need[fits]
        place.append(at)
        period.append(q)
        start.append(first)
    at, q, first = map(np.concatenate, (place, period, start)) if place else (np.zeros(0, np.int64),) * 3
    if not len(at):
        return at, at, q
    # sort suffixes of those texts only in which something may repeat
    texts = np.unique(np.searchsorted(starts, at, side="right") - 1)
    kept = np.zeros(len(joined) + 1, np.int64)
    kept[starts[texts]] += 1
    kept[ends[texts] + 1] -= 1
    kept = np.flatnonzero(np.cumsum(kept))
    common = CommonPrefixes(joined[kept])
    at, first = np.searchsorted(kept, at), np.searchsorted(kept, first)
    reach = common(at, at + q)
    # the look before this one is in the same stretch: leave it to that look
    before = at - 2 * q
    seen = before >= first
    seen[seen] = common(before[seen], before[seen] + q[seen]) >= 2 * q[seen]
    fits = ~seen & (reach >= np.maximum(LEAST_WORDS, PERIODS * q) - 3 * q)
    at, q, first, reach = at[fits], q[fits], first[fits], reach[fits]
    low, high = np.maximum(first, at - 2 * q + 1), at.copy()
    while (low < high).any():
        middle = (low + high) // 2
        back = common(middle, middle + q) >= at - middle
        high, low = np.where(back, middle, high), np.where(back, low, middle + 1)
    end = at + reach + q
    fits = end - low >= np.maximum(LEAST_WORDS, PERIODS * q)
    low, end, q = low[fits], end[fits], q[fits]
    # a stretch also has the multiples of its smallest period
    order = np.lexsort((q, end, low))
    low, end, q = low[order], end[order], q[order]
    fits = np.r_[True, (low[1:] != low[:-1]) | (end[1:] != end[:-1])][:len(low)]
    low, end, q = low[fits], end[fits], q[fits]
    order = np.lexsort((q, low))
    length = (end - low)[order]
    low = kept[low[order]]
    return low, low + length, q[order]


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in portions(batches, "bytes", 4 << 20):
        texts = [text.as_buffer().to_pybytes().split() for text in batch["bytes"]]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        flat = pa.array([word for text in texts for word in text], pa.binary())
        start, end, period = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
        firsts = np.cumsum(sizes + 1) - sizes - 1
        cuts = np.searchsorted(start, np.r_[firsts, sizes.sum() + len(sizes)])
        runs, longest, kept = [], [], []
        for text, first, a, b in zip(texts, firsts.tolist(), cuts, cuts[1:]):
            own = [{"start": s - first, "length": e - s, "period": q}
                   for s, e, q in zip(start[a:b].tolist(), end[a:b].tolist(), period[a:b].tolist())]
            runs.append(own)
            longest.append(min(own, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None))
            if own:
                drop = np.zeros(len(text) + 1, np.int64)
                np.add.at(drop, start[a:b] - first + period[a:b], 1)
                np.add.at(drop, end[a:b] - first, -1)
                text = [text[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0)]
            kept.append(b" ".join(text))
        yield pa.record_batch([batch["doc_id"], pa.array(runs, run_type), pa.array(longest, run_type.value_type), pa.array(kept)],
                              ["doc_id", "runs", "longest", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Cut each periodic run of words in ``docs`` down to its first period.

    Words are separated by ASCII white space.  A run is a stretch of at least 6 words and four times its smallest period
    that can't be longer.  Returns doc_id, ``runs`` (start, length and period in words, by start and then period),
    ``longest`` (the one with most periods; of equal ones the first, then that of the shorter period; null without runs)
    and ``collapsed`` (the bytes of the words that stay, joined by single spaces), one row per row of ``docs``.  Null and
    empty texts have no words and no runs.  Other columns are not read.
    """
    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
        collapse, f"doc_id long, runs array<{run}>, longest {run}, collapsed binary")

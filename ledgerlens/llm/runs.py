"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period q is a pair of equal word sequences q words apart that no
word extends to either side: a maximal pair. All maximal pairs show up where
branches of the LCP-interval tree of the text's suffixes meet, so the tree is
built bottom-up, each interval keeping the places of its suffixes in text
order, with the word to their left telling their class. Two places of
different classes are a maximal pair; if they are near enough for the length
of what they share, that pair is a run as it stands. Only neighbouring places
have to be compared, since the smallest period leaves no place in between.

Suffixes are ranked by prefix doubling with numpy over many texts at once.
Words that start no repeated sequence drop out after two rounds, so ordinary
prose costs little more than splitting it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import unused_name

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
WORDS_AT_ONCE = 200_000  # texts are read in groups of about this many words; a longer text is a group of its own


class _Places:
    """Sorted places in parts of bounded length, so that adding one never moves many."""

    def __init__(self, place: int):
        self.parts, self.size = [[place]], 1

    def __iter__(self) -> Iterator[int]:
        return (p for part in self.parts for p in part)

    def _part(self, place: int) -> int:
        low, high = 0, len(self.parts) - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.parts[middle][-1] >= place else (middle + 1, high)
        return low

    def neighbours(self, place: int) -> list[int]:
        """The nearest places before and after `place`, as far as there are any."""
        k = self._part(place)
        at = bisect_left(self.parts[k], place)
        before = self.parts[k][at - 1 : at] if at else self.parts[k - 1][-1:] if k else []
        return before + self.parts[k][at : at + 1]

    def add(self, place: int) -> None:
        k = self._part(place)
        insort(self.parts[k], place)
        self.size += 1
        if len(self.parts[k]) > 2000:
            self.parts[k : k + 1] = [self.parts[k][:1000], self.parts[k][1000:]]


def _ranks(ids: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... ids until all differ, and all places that share `least` ids with another."""
    levels, active, rank, repeated = [], np.arange(len(ids)), np.zeros(len(ids), np.int32), np.zeros(0, np.int64)
    after = ids
    while len(active):
        order = np.lexsort((after, rank[active]))
        active, after = active[order], after[order]
        old, at = rank[active], np.arange(len(active))
        group = np.r_[True, old[1:] != old[:-1]]
        new = group | np.r_[True, after[1:] != after[:-1]]
        rank = rank.copy()
        rank[active] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        active = active[~(new & np.r_[new[1:], True])]
        if 1 << (len(levels) - 1) <= least:
            repeated = active
        after = rank[np.minimum(active + (1 << (len(levels) - 1)), len(ids) - 1)]
    return levels, repeated


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many ids the suffixes at `a` and `b` (different places) have in common at their start."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        step = (levels[power][a] == levels[power][b]).astype(np.int64) << power
        a, b, length = a + step, b + step, length + step
    return length


def find_runs(ids: np.ndarray, min_length: int, min_exponent: int) -> dict[tuple[int, int], int]:
    """{(start, length): period} of all runs in `ids`, in which no id may repeat across texts and an id of its own ends each text."""
    least = max(min_exponent - 1, min_length - min_length // min_exponent)  # what the two places of any run share
    levels, places = _ranks(ids, least)
    if len(places) < 2:
        return {}
    places = places[np.argsort(levels[-1][places])]
    shared = np.r_[0, _shared(levels, places[:-1], places[1:]), 0]
    runs: dict[tuple[int, int], int] = {}

    def merge(a: _Places, b: _Places, length: int) -> _Places:
        small, large = (a, b) if a.size < b.size else (b, a)
        reach, found = length // (min_exponent - 1), list(small)
        for place in found:
            for other in large.neighbours(place):
                start, period = min(place, other), abs(place - other)
                if period <= reach and length + period >= min_length and (start == 0 or ids[start - 1] != ids[start + period - 1]):
                    key = (start, length + period)
                    runs[key] = min(period, runs.get(key, period))
        for place in found:
            large.add(place)
        return large

    # Intervals that share enough, and hold two places near enough for the longest sequence that any of them share.
    interval = np.cumsum(shared[:-1] < least)
    longest = np.zeros(interval[-1] + 1, np.int64)
    np.maximum.at(longest, interval[1:], np.where(interval[1:] == interval[:-1], shared[1:-1], 0))
    by_place = np.lexsort((places, interval))
    near = np.diff(places[by_place]) <= longest[interval[by_place[1:]]] // (min_exponent - 1)
    near &= interval[by_place[1:]] == interval[by_place[:-1]]
    for number in np.unique(interval[by_place[1:]][near]):
        first, last = np.searchsorted(interval, [number, number + 1])
        waiting: list[tuple[int, _Places]] = []
        current = _Places(int(places[first]))
        for k in range(first + 1, last):
            length = int(shared[k])
            while waiting and waiting[-1][0] >= length:
                deeper, left = waiting.pop()
                current = merge(left, current, deeper)
            waiting.append((length, current))
            current = _Places(int(places[k]))
        while waiting:
            deeper, left = waiting.pop()
            current = merge(left, current, deeper)
    return runs


def _in_texts(texts: list[list[bytes]], min_length: int, min_exponent: int) -> Iterator[dict]:
    """Runs and remaining words of several texts, each given as its words."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    codes = pd.factorize(np.array([w for words in texts for w in (*words, None)], dtype=object))[0].astype(np.int64)
    number = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    ids = (codes + 1) + number * (codes.max() + 2)  # a text's end has code -1, so it gets an id of its own
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in find_runs(ids, min_length, min_exponent).items():
        text = number[start]
        found[text].append((int(start - (ends[text - 1] if text else 0)), length, period))
    for words, runs in zip(texts, found):
        runs.sort(key=lambda r: (r[0], r[2]))
        if runs:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            words = [w for w, repeats in zip(words, np.cumsum(change)) if not repeats]
        yield {"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": b" ".join(words).decode("utf-8", "surrogatepass")}


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """`docs` plus `runs` and `collapsed`: all periodic stretches of each text, and the text without their repeats.

    Words are separated by ASCII white space and compared as they are. A run
    has at least `min_length` words and `min_exponent` (2 or more) times its
    smallest period, and no neighbouring word continues it. `runs` lists start (word
    number from 0), length and period, ordered by start and period.
    `collapsed` keeps only the first period of each run, joined by single
    spaces. Null and empty texts have no runs and collapse to an empty text;
    repeated rows are handled each on its own. Columns named `runs` or
    `collapsed` are replaced.
    """

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for text in batch:
                waiting.append((text or "").encode("utf-8", "surrogatepass").split())
                size += len(waiting[-1])
                if size > WORDS_AT_ONCE:
                    rows += _in_texts(waiting, min_length, min_exponent)
                    waiting, size = [], 0
            rows += _in_texts(waiting, min_length, min_exponent) if waiting else []
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    kept = docs.drop("runs", "collapsed")
    name = unused_name(kept, "found")
    return kept.withColumn(name, search("text")).select(*kept.columns, f"{name}.*")


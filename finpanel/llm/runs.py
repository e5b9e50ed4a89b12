"""Periodic runs: stretches of text that repeat the same words over and over.

The words of each document are sorted by what follows them (a suffix array). Where two
neighbours in that order part after q words, the suffixes on both sides share exactly q
words. If one of them starts q words after the other, the text between them stands
twice in a row there and doesn't go on: a square. Each run ends in one, and turning the
square to the left finds where the run starts. Documents are taken in batches,
sorted together by NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finpanel.session import ship_package

WORDS_AT_ONCE = 200_000
CHECKS_AT_ONCE = 1_000_000
STEP = 64
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(order, place, levels) of the suffixes of `words`, whose last value and every
    separator occur once. levels[k] is equal for suffixes that share 2**k words.

    Prefix doubling: suffixes that still share a group are sorted by the group of what
    follows the part that is known to be equal."""
    size = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(size, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    place = np.empty(size, "i4")
    place[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    levels, known = [place], 1
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))  # positions in groups of several
    while len(open_):
        suffixes = order[open_]
        group = place[suffixes].astype("i8")
        keys = group * size + place[suffixes + known]
        by = np.argsort(keys, kind="stable")
        keys, suffixes, group = keys[by], suffixes[by], group[by]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        order[open_] = suffixes
        place = place.copy()
        place[suffixes] = np.maximum.accumulate(np.where(new, open_, 0))
        levels.append(place)
        open_ = open_[~(new & np.append(new[1:], True))]
        known *= 2
    return order, place, levels


def shared_words(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix shares with the one before it in the order."""
    shared = np.zeros(len(order), "i8")
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[at - 1], order[at]
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a + shared[at]] == levels[k][b + shared[at]]
        shared[at[same]] += 1 << k
    return shared


def intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, split, end): for each split between neighbours that share some words, the
    stretch of the order, end excluded, in which all share as many at least."""
    splits = np.flatnonzero(shared)
    first, end = np.empty(len(splits), "i8"), np.empty(len(splits), "i8")
    waiting: list[int] = []
    depths, places = shared[splits].tolist(), splits.tolist()
    before = -1
    for k, (depth, place) in enumerate(zip(depths, places)):
        if place != before + 1:  # the suffix between shares nothing with its neighbour
            end[waiting] = before + 1
            waiting = []
        start = place - 1
        while waiting and depths[waiting[-1]] > depth:
            last = waiting.pop()
            end[last], start = place, first[last]
        if waiting and depths[waiting[-1]] == depth:
            start = first[waiting[-1]]
        first[k] = start
        waiting.append(k)
        before = place
    end[waiting] = before + 1
    return first, splits, end


def squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square that the word after it doesn't carry on. Each split
    checks the suffixes of its smaller side for partners on the other one."""
    first, split, end = intervals(shared)
    left = split - first <= end - split
    low, count = np.where(left, first, split), np.where(left, split - first, end - split)
    other, beyond = np.where(left, split, first), np.where(left, end, split)
    starts, periods = [np.empty(0, "i8")], [np.empty(0, "i8")]
    cuts = np.searchsorted(np.cumsum(count), np.arange(CHECKS_AT_ONCE, count.sum(), CHECKS_AT_ONCE)) + 1
    for part in np.split(np.arange(len(split)), np.unique(cuts)):
        own = np.repeat(part, count[part])
        offset = np.arange(len(own)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        suffix, period = order[low[own] + offset], shared[split[own]]
        for ahead in (period, -period):
            partner = suffix + ahead
            inside = (partner >= 0) & (partner < len(order))
            at = place[np.where(inside, partner, 0)]
            hit = inside & (at >= other[own]) & (at < beyond[own])
            starts.append(np.minimum(suffix, partner)[hit])
            periods.append(period[hit])
    return np.concatenate(starts), np.concatenate(periods)


def turn_left(words: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The first word from which on words `period` apart are equal up to each `start`."""
    start, open_ = start.copy(), np.arange(len(start))
    back = np.arange(1, STEP + 1)
    while len(open_):
        at = start[open_, None] - back
        same = (words[np.maximum(at, 0)] == words[np.maximum(at, 0) + period[open_, None]]) & (at >= 0)
        steps = np.where(same.all(axis=1), STEP, same.argmin(axis=1))
        start[open_] -= steps
        open_ = open_[steps == STEP]
    return start


def merge_runs(words: np.ndarray, start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs that the squares belong to, each once with its
    smallest period. Of the squares that end at one word the shortest is turned first; what
    lies in its run with a multiple of its period repeats that run."""
    order = np.lexsort((period, start + 2 * period))
    start, period = start[order], period[order]
    end = start + 2 * period
    found = []
    while len(start):
        new = np.ones(len(end), bool)
        new[1:] = end[1:] != end[:-1]
        run_start, run_period = turn_left(words, start[new], period[new]), period[new]
        found.append((run_start, end[new], run_period))
        own = np.cumsum(new) - 1
        left = ~new & ((start < run_start[own]) | (period % run_period[own] != 0))
        start, period, end = start[left], period[left], end[left]
    return tuple(np.concatenate([np.empty(0, "i8"), *column]) for column in zip(*found)) if found else (start, end, period)


def find_runs(documents: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length, period) of all runs of `least` words or more, in order."""
    numbers: dict[bytes, int] = {}
    flat = [numbers.setdefault(w, len(numbers)) for words in documents for w in words]
    sizes = np.array([len(words) for words in documents])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    # Suffixes are only sorted within a document: its number leads each word's.
    owner = np.repeat(np.arange(len(documents)), sizes + 1)
    words = np.zeros(len(owner), "i8")
    ends = firsts + sizes
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    words[inside] = np.array(flat, "i8") + 1
    words += owner * (len(numbers) + 1)
    order, place, levels = sort_suffixes(words)
    start, end, period = merge_runs(words, *squares(order, place, shared_words(order, levels)))
    long = end - start >= max(least, 0)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return owner[start], start - firsts[owner[start]], end - start, period


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `docs` (doc_id, text).

    Words are what stands between ASCII white space. A run is a stretch of at least `least`
    words, and of two periods, in which words `period` apart are equal and which no
    neighbouring word carries on; `period` is its smallest. `runs` holds (start, length,
    period) by start, then period. `collapsed` is the text without what repeats: its words
    joined by one space, without those that any run contains after its first period. Null
    and empty texts have no runs and collapse to an empty text. Rows that repeat an id
    each get a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[list[bytes]] = []

        def found() -> pa.RecordBatch:
            owner, start, length, period = find_runs(texts, least)
            collapsed = [b" ".join(words) for words in texts]
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            for k in np.unique(owner).tolist():
                own = slice(bounds[k], bounds[k + 1])
                dropped = np.zeros(len(texts[k]) + 1, "i8")
                np.add.at(dropped, start[own] + period[own], 1)
                np.add.at(dropped, start[own] + length[own], -1)
                kept = (np.cumsum(dropped[:-1]) == 0).tolist()
                collapsed[k] = b" ".join([w for w, keep in zip(texts[k], kept) if keep])
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], fields=list(RUN))
            runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)
            columns = [pa.array(ids, pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())]
            return pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1]) + 1
                if held >= WORDS_AT_ONCE:
                    yield found()
                    ids, texts, held = [], [], 0
        if ids:
            yield found()

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

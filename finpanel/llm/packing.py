"""Packing of token sequences by a configuration linear program.

A configuration is a multiset of lengths that fits into one sequence. The program
asks for as few configurations as cover every length as often as it occurs. It needs
the histogram of lengths only, which has at most `capacity` entries at any input size.

Its first configurations are those of a best-fit plan. Every length has a weight, and a
knapsack finds the configuration that is worth most. That gives a bound which no plan can
beat, and, while the plan is above it, new configurations: weights fall where they cover
a length, so that the next ones cover others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm import bpe
from finpanel.llm.tables import stored
from finpanel.llm.tokens import broadcast_tokenizer

ROWS_IN_A_GROUP = 50_000
IDS_IN_A_BATCH = 500_000
BYTES_AT_ONCE = 16 * 1024 * 1024


def cut_ids(doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int) -> pa.RecordBatch:
    """Close each list of ids by `end_id` and cut it into pieces of `capacity` ids."""
    bounds = ids.offsets.to_numpy()
    closed = np.insert(ids.values.to_numpy(), bounds[1:], end_id).astype("<i4", copy=False)
    sizes = np.diff(bounds).astype("i8") + 1
    counts = -(-sizes // capacity)
    rows = np.repeat(np.arange(len(sizes)), counts)
    pieces = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    starts = pieces * capacity
    lengths = np.minimum(sizes[rows] - starts, capacity)
    ends = np.append(0, np.cumsum(lengths))
    columns = {
        "doc_id": doc_ids.cast(pa.int64()).take(pa.array(rows)),
        "piece": pa.array(pieces.astype("i4")),
        "start": pa.array(starts),
        "length": pa.array(lengths),
        "ids_crc32": pa.array([zlib.crc32(closed[a:b]) for a, b in pairwise(ends.tolist())], pa.int64()),
        "token_ids": pa.ListArray.from_arrays(ends.astype("i4"), closed),
    }
    return pa.record_batch(columns)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The ids of each document (doc_id, text), closed by `end_id`, cut into pieces of
    `capacity` ids: doc_id, piece, start, length, token_ids and `ids_crc32`, the CRC-32 of its
    ids as little-endian 32-bit numbers. A null text is empty: one piece of the closing id."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.merging_encoder(definition.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            shares = np.cumsum(sizes, dtype="i8") // BYTES_AT_ONCE
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(shares)) + 1).tolist(), len(batch)]):
                docs = batch.slice(first, last - first)
                found = cut_ids(docs.column(0), encoder.lists(docs.column(1)), capacity, end_id)
                rows = max(1, IDS_IN_A_BATCH // capacity)
                yield from (found.slice(k, rows) for k in range(0, len(found), rows))
        encoder.forget()  # the worker stays, and later steps need its memory

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_configuration(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Knapsack: how often to take each length so that they fit into `capacity` and are
    worth most, and what they are worth."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            values = best[room - lengths[: fitting[room]]] + worth[: fitting[room]]
            k = int(values.argmax())
            if values[k] > best[room]:
                best[room], last[room] = values[k], k
    times, room = np.zeros(len(lengths), "i8"), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            times[last[room]] += 1
            room -= lengths[last[room]]
    return times, float(best[capacity])


def rounded(columns: list[np.ndarray], uses: list[float], lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Whole uses of configurations: the fractional ones rounded down, then as many more as
    there are pieces for; what is left over goes where it fits best."""
    left, plan = demand.copy(), []
    order = sorted(range(len(columns)), key=lambda k: -uses[k])
    for at_most in (lambda k: int(uses[k] + 1e-6), lambda k: int(left.max(initial=0))):
        for k in order:
            held = columns[k] > 0
            times = min(at_most(k), int((left[held] // columns[k][held]).min()))
            if times > 0:
                left -= times * columns[k]
                plan.append(({int(n): int(m) for n, m in zip(lengths[held], columns[k][held])}, times))
    return plan + best_fit({int(n): int(m) for n, m in zip(lengths, left) if m}, capacity)


def solve(histogram: dict[int, int], capacity: int, accuracy: float = 0.1, gap: float = 0.001, rounds: int = 2000) -> list[tuple[dict[int, int], int]]:
    """Configurations {length: times} and how often each is used; together they hold every
    length exactly as often as the histogram does.

    Multiplicative weights: a round uses the configuration that is worth most until the
    whole demand of some length is met once more, and lengths lose worth as they are covered,
    slower with a finer `accuracy`. It ends when every length is covered often enough for the
    uses to be in proportion, or when the bound shows that no plan is shorter by more than a
    share of `gap`. More `rounds` than given are not made. The best plan found counts, which is never longer than
    the first.
    """
    if not histogram:
        return []
    count = lambda found: sum(times for _, times in found)
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[int(n)] for n in lengths])
    plan = best_fit(histogram, capacity)
    columns: dict[bytes, np.ndarray] = {}
    uses: Counter = Counter()
    covered, worth, least = np.zeros(len(lengths)), lengths / capacity, 0
    enough = (np.log(len(lengths)) + 1) / accuracy
    for _ in range(rounds):
        times, value = best_configuration(lengths, worth, capacity)
        # Scaled to a value of 1, the weights are a feasible dual solution.
        least = max(least, int(np.ceil(demand @ worth / value - 1e-6)))
        if count(plan) <= least * (1 + gap) or covered.min() >= enough:
            break
        use = (demand[times > 0] / times[times > 0]).min()
        columns[times.tobytes()] = times
        uses[times.tobytes()] += use
        covered += use * times / demand
        worth = np.exp(accuracy * (covered.min() - covered)) / demand
    if columns and covered.min() > 0:
        shares = [uses[key] / covered.min() for key in columns]
        plan = min(plan, rounded(list(columns.values()), shares, lengths, demand, capacity), key=count)
    return plan


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Longest first, each into the fullest sequence that still has room for it. Sequences
    that hold the same are counted, not listed, so work grows with the number of lengths."""
    open_: list[tuple[int, int]] = []
    held: list[tuple[dict[int, int], int]] = []

    def put(room: int, chosen: dict[int, int], times: int) -> None:
        if times:
            insort(open_, (room, len(held)))
            held.append((chosen, times))

    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        while n:
            k = bisect_left(open_, (length, 0))
            if k < len(open_):
                room, place = open_.pop(k)
                chosen, times = held[place]
                held[place] = (chosen, 0)
            else:
                room, chosen, times = capacity, {}, n
            each = room // length
            full = min(times, n // each)
            rest = n - full * each if full < times and n - full * each < each else 0
            put(room - each * length, chosen | {length: each}, full)
            put(room - rest * length, chosen | {length: rest}, int(rest > 0))
            if chosen:
                put(room, chosen, times - full - (rest > 0))
            n -= full * each + rest
    return [(chosen, times) for chosen, times in held if times]


def placements(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, sequence, times a sequence, offset): where its
    pieces go by their rank among those of equal length."""
    rows: dict[int, list] = {}
    ranks: Counter = Counter()
    sequence = 0
    for chosen, times in plan:
        offset = 0
        for length, n in chosen.items():
            rows.setdefault(length, []).append((ranks[length], sequence, n, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(r, "i8") for length, r in rows.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces (length up to `capacity`, and `_key`,
    which no other piece has): few sequences of at most `capacity` tokens, each filled from 0
    without gaps.

    Only keys and lengths are ranked and placed; their places are joined to the pieces, which
    move once. Pieces are ranked among those of equal length in groups of bounded size, so
    one frequent length is spread over tasks. The plan that tasks get has no more rows than
    the histogram and the solver's configurations allow.
    """
    groups = max(1, pieces.count() // ROWS_IN_A_GROUP)
    keyed = pieces.select("_key", "length", F.pmod(F.xxhash64("_key"), F.lit(groups)).alias("_group"))
    sizes = keyed.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    histogram = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(placements(solve(histogram, capacity)))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")
    sizes = sizes.select("length", "_group", before.alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("_key")
    ranked = keyed.withColumn("_rank", F.row_number().over(order) - 1).join(sizes, ["length", "_group"])

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        out = np.empty((len(lengths), 2), "i8")
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        for n in np.unique(length):
            rows, at = plan.value[int(n)], np.flatnonzero(length == n)
            row = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1]
            nth = rank[at] - row[:, 0]
            out[at, 0] = row[:, 1] + nth // row[:, 2]
            out[at, 1] = row[:, 3] + nth % row[:, 2] * n
        return pa.StructArray.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["sequence_id", "offset"])

    placed = ranked.select("_key", place("length", F.col("_rank") + F.col("_before")).alias("_place"))
    # Always a merge join: places are never small for long.
    joined = pieces.join(placed.hint("merge"), "_key")
    return joined.select(*[c for c in pieces.columns if c != "_key"], "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents (doc_id, text) into few sequences of `capacity` tokens; only
    longer documents are cut. One row per piece: where it comes from, its token ids and
    their checksum, and where they go. An empty table gives no rows; other columns are
    ignored."""
    pieces = cut_documents(docs, tokenizer, capacity).withColumn("_key", F.monotonically_increasing_id())
    return pack(stored(pieces, "pieces"), capacity)

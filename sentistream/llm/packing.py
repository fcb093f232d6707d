"""Packing of tokenized documents into sequences of a fixed number of tokens.

``cut`` tokenizes documents and cuts those that are too long for a sequence.  ``pack`` places the pieces:

1. Count the pieces of each length.  There are at most ``capacity`` lengths, so the rest of the planning works on counts.
2. Deal the long pieces into groups of equal cardinality and round lengths up to the longest of their group.
3. With the few sizes left, choose configurations (which sizes share a sequence) that fill sequences best, and use each
   as often as its sizes last.
4. Put actual lengths in the place of the rounded ones.
5. Put the short pieces, longest first, where they fit best; open new sequences only for what is left.

Several numbers of groups are tried and the plan with the fewest sequences is taken.  Pieces then find their places by
their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.llm.tokens import worker_tokenizer
from sentistream.session import scratch_path

CAPACITY = 2048
GROUPS = (32, 128, CAPACITY)
SHORT = 8  # pieces of up to capacity / SHORT tokens are short
SALTS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length and ids_crc32 (of the ids as little-endian 32-bit numbers).

    A document is its token ids and a closing 0; a null or empty text is the 0 alone.  ``vocabulary`` is the content of a
    tokenizer file.  Rows with equal or null doc_id are documents of their own.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.ids(text.as_py() or "") + b"\0\0\0\0"
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((key, i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [*zip(*rows, strict=True)] or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def _configurations(sizes: list[int], left: list[int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Yield (times, groups of the pieces in one sequence) until no piece is left; ``sizes`` descend."""
    for first, size in enumerate(sizes):
        while left[first]:
            made: dict[int, tuple[int, ...]] = {size: (first,)}  # filling: groups that make it
            for g in range(first, len(sizes)):
                if sizes[g] > capacity - size or not left[g]:
                    continue
                for _ in range(min(left[g] - (g == first), capacity // sizes[g])):
                    more = {f + sizes[g]: (*c, g) for f, c in made.items() if f + sizes[g] <= capacity}
                    more = {f: c for f, c in more.items() if f not in made}
                    if not more:
                        break
                    made |= more
                if capacity in made:
                    break
            best = made[max(made)]
            times = min(left[g] // best.count(g) for g in set(best))
            for g in best:
                left[g] -= times
            yield times, list(best)


def _take(queue: list[list[int]], n: int) -> list[tuple[int, int]]:
    """Remove ``n`` pieces from the end of a queue of [length, pieces]."""
    taken = []
    while n:
        length, there = queue[-1]
        used = min(there, n)
        taken.append((length, used))
        queue[-1][1] -= used
        n -= used
        if there == used:
            queue.pop()
    return taken


def plan(counts: dict[int, int], capacity: int, groups: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (how many, lengths in each) for ``counts`` pieces of each length."""
    long = sorted((n for n in counts if capacity // SHORT < n < capacity), reverse=True)
    if groups >= len(long):
        queues = [[[n, counts[n]]] for n in long]
    else:
        per_group = -(-sum(counts[n] for n in long) // groups)
        rest, queues = [[n, counts[n]] for n in reversed(long)], []
        while rest:
            queues.append([[n, c] for n, c in _take(rest, min(per_group, sum(c for _, c in rest)))])
    sizes, left = [q[0][0] for q in queues], [sum(n for _, n in q) for q in queues]

    open_runs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # free space: sequences
    for times, slots in _configurations(sizes, left, capacity):
        filled = [_take(queues[g], times) for g in slots]
        while filled[0]:
            run = min(f[-1][1] for f in filled)
            lengths = tuple(f[-1][0] for f in filled)
            open_runs[capacity - sum(lengths)].append((run, lengths))
            for f in filled:
                length, there = f.pop()
                if there > run:
                    f.append((length, there - run))

    spaces = sorted(open_runs)

    def put(bins: int, lengths: tuple[int, ...]) -> None:
        space = capacity - sum(lengths)
        if space not in open_runs:
            bisect.insort(spaces, space)
        open_runs[space].append((bins, lengths))

    for n in sorted((n for n in counts if n <= capacity // SHORT), reverse=True):
        rest = counts[n]
        while rest:
            at = bisect.bisect_left(spaces, n)
            if at == len(spaces):  # no sequence has room for this length: open new ones
                each = min(rest, capacity // n)
                put(rest // each, (n,) * each)
                rest %= each
                continue
            space = spaces[at]
            bins, lengths = open_runs[space].pop()
            if not open_runs[space]:
                del open_runs[space], spaces[at]
            if bins > rest:
                put(bins - rest, lengths)
            put(min(bins, rest), (*lengths, n))
            rest -= min(bins, rest)
    whole = [(counts[capacity], (capacity,))] if counts.get(capacity) else []
    return whole + [run for runs in open_runs.values() for run in runs]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any table with doc_id, piece and length, 1 to ``capacity``) with sequence_id and offset.

    Offsets in a sequence run on without gaps.  Rows that are equal are placed one by one.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    salted = pieces.withColumn("_salt", salt)
    parts = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))  # at most capacity x SALTS rows
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = {r[0]: r[1] for r in parts.groupBy("length").agg(F.sum("_n")).collect()}
    runs = min((plan(counts, capacity, g) for g in GROUPS), key=lambda p: sum(n for n, _ in p))

    slots, sequence, used = [], 0, defaultdict(int)  # length, first rank, first sequence, offset
    for bins, lengths in runs:
        offset = 0
        for n in lengths:
            slots.append((n, used[n], sequence, offset))
            used[n] += bins
            offset += n
        sequence += bins
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    starts = table[:, 0] * 2**48 + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = table[np.searchsorted(starts, length.to_numpy() * 2**48 + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + rank.to_numpy() - at[:, 1], "offset": at[:, 3]})

    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1)
    offsets = parts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = (F.col("_rank") + F.col("_before")).cast("long")
    return (ranked.join(F.broadcast(offsets), ["length", "_salt"]).withColumn("_at", place("length", rank))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and place whole documents: the columns of ``cut`` with sequence_id and offset."""
    folder = scratch_path(docs.sparkSession, "pieces")
    cut(docs, vocabulary, capacity).write.parquet(folder)
    return pack(docs.sparkSession.read.schema(PIECES).parquet(folder), capacity)

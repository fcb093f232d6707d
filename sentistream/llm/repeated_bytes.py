"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in the same text or another, is removed.

Each such window is assigned to an anchor, its 32-byte gram of least hash, so equal windows have equal anchors at equal
places.  Neighbouring windows share an anchor and form a run:

1. Runs that occur twice as a whole are repeated; their text is not looked at again.
2. A run whose anchor occurs only there has no repeated window.
3. The other runs, at the edges of repeated passages, are cut into pieces of at most ``STEP`` windows at fixed distances
   from the anchor.  The bytes that all windows of a piece share are its core.  Pieces of equal cores go to one shard, as
   the core's number between the few bytes around it.  A suffix array of the shard, by induced sorting, and its common
   prefixes tell which windows occur again.

A passage in a third of all documents has cores in as many pieces.  Cores in more than ``SHARD`` pieces are left out of the
shards; their windows are counted by what surrounds the core, which Spark adds up before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.llm.shingles import mix
from sentistream.llm.suffix_array import repeated_starts
from sentistream.session import scratch_path

LENGTH = 400
GRAM = 32
STEP = 32
SHARD = 10_000
_PIECE = 1 << 22  # bytes looked at together; pieces of a longer text overlap by a window
_BASE = 0x9E3779B97F4A7C15


class WindowHasher:
    """Hashes of the substrings of a text; make one in each task."""

    def __init__(self, length: int = LENGTH, seed: int = 4):
        self.length = length
        self.value = np.random.default_rng(seed).integers(1, 2**64, 256, dtype=np.uint64)
        self.up, self.down = self._powers(1 << 17)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = self._powers(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[: len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to ``end``."""
        return mix((sums[end] - sums[start]) * self.down[start])

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """(first, last, place, end, times, anchor, digest, check): the runs of windows of a text with their hashes.

        ``place`` is where the anchor starts.  Equal runs in a row, as in a text of one repeated word, are given once: their
        number is ``times`` and the last window of them all is ``end``.
        """
        for base in range(0, max(1, len(text) - self.length + 1), _PIECE):
            data = np.frombuffer(text, np.uint8)[base : base + _PIECE + self.length - 1]
            windows = len(data) - self.length + 1
            if windows < 1:
                return
            sums = self.sums(data)
            at = np.arange(len(data) - GRAM + 1)
            gram = self.between(sums, at, at + GRAM)
            low = np.uint64(2 * _PIECE - 1)
            ranked = (gram & ~low) | at.astype(np.uint64)
            width = self.length - GRAM + 1
            blocks = np.full((-(-len(ranked) // width) * width), 2**64 - 1, np.uint64)
            blocks[: len(ranked)] = ranked
            blocks = blocks.reshape(-1, width)
            ahead = np.minimum.accumulate(blocks, axis=1).ravel()
            back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            anchor = (np.minimum(back[:windows], ahead[width - 1 : width - 1 + windows]) & low).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
            last = np.concatenate((first[1:] - 1, [windows - 1]))
            digest = self.between(sums, first, last + self.length)
            check = self.between(sums, first, anchor[first] + GRAM) ^ (last - first).astype(np.uint64)
            place, name = anchor[first], gram[anchor[first]]
            new = np.ones(len(first), bool)
            new[1:] = (digest[1:] != digest[:-1]) | (check[1:] != check[:-1]) | (name[1:] != name[:-1])
            new = np.flatnonzero(new)
            after = np.append(new[1:], len(first))
            yield (first[new] + base, last[new] + base, place[new] + base, last[after - 1] + base, after - new,
                   name[new], digest[new], check[new])


def _bytes(value: str | None) -> bytes:
    return (value or "").encode()


def _nth(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _pieces(length: int, step: int):
    """Cuts runs at fixed distances from their anchors.

    Per piece: its first window (``at``), that window's place among the ``step`` possible ones (``skip``), two hashes of the
    core, and the bytes before and after the core that the windows reach (``around``).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = WindowHasher(length), WindowHasher(length, 5)
        for batch in batches:
            for row, value, runs in zip(*(batch.column(c) for c in ("row", "text", "runs")), strict=True):
                text = _bytes(value.as_py())
                first, last, place, single = (runs.values.field(c).to_numpy(zero_copy_only=False) for c in ("first", "last", "place", "single"))
                base = place - (length - GRAM)
                low = (first - base) // step
                count = (last - base) // step - low + 1
                run = np.repeat(np.arange(len(first)), count)
                base = base[run] + (_nth(count) + low[run]) * step
                at, end = np.maximum(first[run], base), np.minimum(last[run], base + step - 1)
                left, right = base + step - 1, base + length
                cores = np.empty((2, len(at)), np.int64)
                block = at // _PIECE
                for here in (np.flatnonzero(block == b) for b in np.unique(block)):
                    start = int(at[here].min())
                    data = np.frombuffer(text, np.uint8)[start : int(right[here].max())]
                    for core, hasher in zip(cores, hashers, strict=True):
                        core[here] = hasher.between(hasher.sums(data), left[here] - start, right[here] - start).view(np.int64)
                around = [text[a:b] + text[c:d] for a, b, c, d in zip(*(x.tolist() for x in (at, left, right, end + length)), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row.as_py(), np.int64)), pa.array(at), pa.array((at - base).astype(np.int32)), *map(pa.array, cores),
                     pa.array(around, pa.binary()), pa.array(single[run])], ["row", "at", "skip", "core", "core2", "around", "single"])

    return cut


def _search(step: int):
    """Finds the windows of a shard's pieces that occur in another piece."""
    def search(shard: pa.Table) -> pa.Table:
        cores = np.stack([shard.column(c).to_numpy() for c in ("core", "core2")])
        order = np.lexsort(cores)
        new = np.append(True, (np.diff(cores[:, order]) != 0).any(axis=0))
        core = np.empty(len(order), np.int64)
        core[order] = np.cumsum(new) - 1
        # a core that occurs once has no partner; one without single runs is known to be repeated
        single = shard.column("single").to_numpy()
        wanted = (np.bincount(core) > 1) & (np.bincount(core, single) > 0)
        shard, core, single = shard.filter(pa.array(wanted[core])), core[wanted[core]], single[wanted[core]]
        skip, around = shard.column("skip").to_numpy().astype(np.int64), shard.column("around").to_pylist()
        before = step - 1 - skip
        sizes = np.fromiter(map(len, around), np.int64, len(around))
        starts = np.cumsum(sizes + 2) - (sizes + 2)
        # 0 ends a piece, 1 to 256 are bytes, higher symbols are cores
        text = np.zeros(int((sizes + 2).sum()), np.int64)
        inner = np.ones(len(text), bool)
        inner[starts + before] = inner[starts + sizes + 1] = False
        text[inner] = np.frombuffer(b"".join(around), np.uint8).astype(np.int64) + 1
        text[starts + before] = core + 257
        again = repeated_starts(text, step)
        windows = sizes - step + 2
        piece = np.repeat(np.arange(len(sizes)), windows)
        nth = _nth(windows)
        hit = again[starts[piece] + nth] & single[piece]
        piece, at = piece[hit], (shard.column("at").to_numpy()[piece] + nth)[hit]
        joined = (piece[1:] == piece[:-1]) & (at[1:] == at[:-1] + 1)
        new, final = np.ones(len(at), bool), np.ones(len(at), bool)
        new[1:], final[:-1] = ~joined, ~joined
        return pa.table({"row": shard.column("row").to_numpy()[piece[new]], "first": at[new], "last": at[final]})

    return search


def _edge_windows(docs: DataFrame, kinds: DataFrame, folder: str, length: int, shard: int) -> DataFrame:
    """(row, first, last): the repeated windows of runs that occur once but share their anchor with others."""
    spark, step = docs.sparkSession, min(STEP, length - GRAM)
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    runs = (kinds.join(mixed, "anchor", "left_semi").groupBy("one.row")
            .agg(F.collect_list(F.struct("one.first", "one.last", "one.place", (F.col("n") == 1).alias("single"))).alias("runs")))
    schema = "row long, at long, skip int, core long, core2 long, around binary, single boolean"
    docs.join(runs, "row").mapInArrow(_pieces(length, step), schema).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(schema).parquet(f"{folder}/pieces")

    core, piece = ["core", "core2"], ["core", "core2", "skip", "around"]
    common = pieces.groupBy(*core).agg(F.count(F.lit(1)).alias("pieces")).where(F.col("pieces") > shard).select(*core)
    common.write.parquet(f"{folder}/common")
    common = spark.read.schema(common.schema).parquet(f"{folder}/common")
    shards = pieces.count() // shard + 1
    sharded = (pieces.join(common, core, "left_anti").withColumn("shard", F.pmod(F.xxhash64(*core), F.lit(shards)))
               .groupBy("shard").applyInArrow(_search(step), "row long, first long, last long"))

    crowded = pieces.join(common, core, "left_semi")
    texts = crowded.groupBy(*piece).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at", "single")).alias("one"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema(texts.schema).parquet(f"{folder}/texts")
    whole = (crowded.where("single").join(texts.where("n > 1").select(*piece), piece, "left_semi")
             .select("row", F.col("at").alias("first"), F.expr(f"at + length(around) - {step - 1}").alias("last")))
    windows = (texts.select(*core, "one.*", "n", "skip", "around", F.explode(F.expr(f"sequence(skip, length(around) - {step - 1} + skip)")).alias("nth"))
               .withColumn("around", F.expr(f"substring(around, nth - skip + 1, {step - 1})")))
    again = windows.groupBy(*core, "nth", "around").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts")
    place = F.expr("at + nth - skip")
    counted = (windows.where("n = 1 AND single").join(again, [*core, "nth", "around"], "left_semi")
               .select("row", place.alias("first"), place.alias("last")))
    return sharded.unionByName(whole).unionByName(counted)


def remove_repeated(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", shard: int = SHARD) -> DataFrame:
    """Per row: ``key``, n_bytes, n_removed, n_spans (longest removed stretches) and kept (the remaining bytes).

    A null text counts as empty; texts shorter than ``length`` bytes stay as they are.  Repeated rows repeat each other's
    bytes.  What is left of a text may begin or end inside a character, so it is returned as binary.  ``shard`` is the
    number of pieces that one suffix array is meant to hold; it doesn't change the result.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "repeated-bytes")
    rows = docs.select(F.xxhash64(key, text).alias("row"), F.col(key), F.col(text).alias("text"))
    names = ["row", "first", "last", "place", "end", "times", "anchor", "digest", "check"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(length)
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
            for row, value in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                for run in hasher.runs(_bytes(value.as_py())):
                    for part, column in zip(found, (np.full(len(run[0]), row, np.int64), *run), strict=True):
                        part.append(column.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names)

    schema = ", ".join(f"{name} long" for name in names)
    rows.select("row", "text").mapInArrow(find, schema).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(schema).parquet(f"{folder}/runs")
    kinds = runs.groupBy("anchor", "digest", "check").agg(F.sum("times").alias("n"), F.min(F.struct("row", "first", "last", "place")).alias("one"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.schema(kinds.schema).parquet(f"{folder}/kinds")

    whole = (runs.join(kinds.where("n > 1").select("anchor", "digest", "check"), ["anchor", "digest", "check"], "left_semi")
             .select("row", "first", F.col("end").alias("last")))
    spans = (whole.unionByName(_edge_windows(rows.select("row", "text"), kinds, folder, length, shard))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, parts in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = _bytes(value.as_py())
                kept, end, n_spans, removed = [], 0, 0, 0
                for p in parts.as_py() or []:
                    start, stop = p["first"], p["last"] + length
                    if start > end or not n_spans:
                        kept.append(data[end:start])
                        n_spans += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                out.append((len(data), removed, n_spans, b"".join([*kept, data[end:]])))
            columns = [*zip(*out, strict=True)] or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *(pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.binary()), strict=True))],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.join(spans, "row", "left").select(key, "text", "spans").mapInArrow(cut, schema)

"""Similarity join of documents by the Jaccard likeness of their word shingles, without a missed pair.

All shingles have one order: those that are rare come first, those that many documents hold come last.  Two similar sets
must share a shingle among the first few of each, its prefix.  Where a prefix can't do without common shingles, which
would make many candidates, it is lengthened, and a candidate then has to share correspondingly more of it.

The join works on groups, as copies of one text would otherwise give all their pairs:

1. Texts with the same set of shingles are one.
2. In each bucket (the texts whose prefix has a certain shingle) every text is compared with one pivot.  Links join texts
   into groups.  Further rounds take other pivots, where a bucket still holds several groups.
3. What is left are pairs in one bucket but in different groups; all of them whose prefixes share as much as those of
   similar texts must are compared.

So no similar pair can keep two groups apart, and texts of one group are not compared over and over.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentistream.llm.shingles import Shingler, mix
from sentistream.llm.similar import PERCENT, components, verified
from sentistream.session import scratch_path

COMMON = 200_000  # shingles whose frequency orders them; further ones count as rare, which costs time, not pairs
EXTRA = 3  # a prefix is lengthened by this many shingles at most
PIVOT_ROUNDS = 3
_COUNTED = 1 << 22  # hashes counted together


def _digest(one: np.ndarray) -> tuple[int, int]:
    """Two independent sums over a set of hashes."""
    return int(one.sum().view(np.int64)), int(mix(one ^ np.uint64(0xA5A5A5A55A5A5A5A)).sum().view(np.int64))


def _survey(docs: DataFrame) -> DataFrame:
    """Per text (id, n, a, b): its number of shingles and digest; besides, rows (hash, times) of shingles often seen in a task."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, waiting, size = Shingler(), [], 0

        def often() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(waiting or [np.empty(0, np.uint64)]), return_counts=True)
            hashes, times = hashes[times > 2].view(np.int64), times[times > 2]
            none = pa.nulls(len(times), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, none, pa.array(hashes), pa.array(times)], names)

        names = ["id", "n", "a", "b", "hash", "times"]
        for batch in batches:
            rows = []
            for one in shingler.sets(batch.column("text")):
                rows.append((len(one), *_digest(one)))
                waiting.append(one)
                size += len(one)
                if size > _COUNTED:
                    yield often()
                    waiting, size = [], 0
            n, a, b = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True)) if rows else [pa.array([], pa.int64())] * 3
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), n, a, b, none, none], names)
        yield often()

    return docs.mapInArrow(look, "id long, n long, a long, b long, hash long, times long")


def _prefixes(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(id, n, a, b, need, prefix) per text with words; ``common`` holds hashes from the least to the most frequent."""
    order = np.argsort(common).astype(np.int64)
    ordered = common[order]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            keep, rows = [], []
            for i, one in enumerate(shingler.sets(batch.column("text"))):
                n = len(one)
                if not n:
                    continue
                at = np.minimum(np.searchsorted(ordered, one), max(len(ordered) - 1, 0))
                known = ordered[at] == one if len(ordered) else np.zeros(n, bool)
                rare = one[~known]
                length = n - -(-percent * n // 100) + 1
                extra = min(EXTRA, max(0, length - len(rare)), n - length)
                if len(rare) < length + extra:
                    often = one[known][np.argsort(order[at[known]])]
                    rare = np.concatenate((rare, often))
                keep.append(i)
                rows.append((n, *_digest(one), extra + 1, rare[: length + extra].view(np.int64)))
            columns = [*zip(*rows, strict=True)] or [[]] * 5
            types = [*[pa.int64()] * 4, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(keep, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["id", "n", "a", "b", "need", "prefix"])

    return docs.mapInArrow(cut, "id long, n long, a long, b long, need long, prefix array<long>")


def _least_overlap(n: Column, other_n: Column, percent: int) -> Column:
    """How many shingles two similar sets of these sizes share at least."""
    return F.floor(((n + other_n) * percent + percent + 99) / (100 + percent))


def _least_matches(n: Column, need: Column, other_n: Column, other_need: Column, percent: int) -> Column:
    """How many shingles the prefixes of two similar sets share at least.

    Of the set whose prefix ends first, what it shares lies either in both prefixes or behind its own.
    """
    def behind(size: Column, extra: Column) -> Column:
        return F.floor((size * percent + 99) / 100) - extra

    overlap = _least_overlap(n, other_n, percent)
    return F.greatest(overlap - F.greatest(behind(n, need), behind(other_n, other_need)), F.least(need, other_need))


def similar_groups(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, n_shingles and component_id, the smallest key that links of similar texts lead to.

    Texts link when 100 * intersection >= percent * union of their sets of five-word shingles.  A null, empty or white
    text has no shingles and links with nothing: its component is its own key.  Rows with equal keys are rows of their
    own; a row without a key has a component only if its text is similar to one with a key.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    folder = scratch_path(spark, "ngram-join")

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    survey = keep(_survey(rows), "survey")
    often = (survey.where("hash IS NOT NULL").groupBy("hash").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "hash").limit(COMMON).toPandas())
    common = often["hash"].to_numpy(np.int64)[::-1].copy().view(np.uint64)

    heads = (_prefixes(rows.where("id IS NOT NULL"), common, percent).groupBy("n", "a", "b")
             .agg(F.min("id").alias("id"), F.min_by(F.struct("need", "prefix"), "id").alias("p")))
    buckets = heads.select("id", "n", "p.need", F.posexplode("p.prefix").alias("at", "hash"))
    shared = keep(buckets.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where("size > 1").drop("size"), "shared")
    texts = rows.where("id IS NOT NULL")

    fits = (F.col("n") * 100 >= F.col("other.n") * percent) & (F.col("other.n") * 100 >= F.col("n") * percent)
    least = _least_matches(F.col("n"), F.col("need"), F.col("other.n"), F.col("other.need"), percent)
    matches = F.count(F.lit(1)).alias("matches")
    links: list[DataFrame] = []
    groups = None
    for turn in range(PIVOT_ROUNDS + 1):
        here = shared.withColumn("component", F.col("id"))
        if groups is not None:
            bucket = Window.partitionBy("hash")
            here = (shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
                    .withColumn("several", F.min("component").over(bucket) != F.max("component").over(bucket))
                    .where("several").drop("several"))
        if turn < PIVOT_ROUNDS:
            # each text is compared with the pivot that it meets most often
            rank = F.xxhash64(F.lit(turn), "id") if turn else F.col("id")  # one order for all buckets
            pivot = F.min(F.struct(rank.alias("rank"), "id", "n", "need", "component")).over(Window.partitionBy("hash"))
            pairs = (here.withColumn("other", pivot).where(F.col("component") != F.col("other.component")).where(fits)
                     .groupBy("id", F.col("other.id").alias("pivot")).agg(matches, F.min(least).alias("least"))
                     .where("2 * matches >= least")
                     .groupBy("id").agg(F.max_by("pivot", F.struct("matches", "pivot")).alias("pivot"))
                     .select(F.least("id", "pivot").alias("left_id"), F.greatest("id", "pivot").alias("right_id")).distinct())
        else:
            here = keep(here, "left")
            other = here.select("hash", F.struct("id", "n", "need", "component", "at").alias("other"))
            # the first shingle that two similar sets share stands very early in the smaller one
            early = F.col("at") <= F.col("n") - F.floor((2 * percent * F.col("n") + 99 + percent) / (100 + percent))
            # and in both sets enough shingles follow it to make up the overlap
            left = F.least(F.col("n") - F.col("at"), F.col("other.n") - F.col("other.at"))
            enough = left >= _least_overlap(F.col("n"), F.col("other.n"), percent)
            met = (here.where(early).join(other, "hash").where(F.col("n") <= F.col("other.n")).where(enough)
                   .where(F.col("component") != F.col("other.component")).where(fits)
                   .groupBy(F.col("id").alias("left_id"), F.col("other.id").alias("right_id")).agg(F.min(least).alias("least")))
            lists = here.groupBy("id").agg(F.collect_set("hash").alias("hashes"))
            pairs = (met.join(lists.select(F.col("id").alias("left_id"), F.col("hashes").alias("mine")), "left_id")
                     .join(lists.select(F.col("id").alias("right_id"), F.col("hashes").alias("yours")), "right_id")
                     .where(F.size(F.array_intersect("mine", "yours")) >= F.col("least")).select("left_id", "right_id"))
        found = keep(verified(keep(pairs, f"pairs-{turn}"), texts, percent).select("left_id", "right_id"), f"links-{turn}")
        links.append(found)
        groups = components(reduce(DataFrame.unionAll, links))

    classes = (survey.where("hash IS NULL AND id IS NOT NULL AND n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("id"))
               .join(groups, "id", "left").select("n", "a", "b", F.coalesce("component", "id").alias("component_id")))
    return (survey.where("hash IS NULL").join(classes, ["n", "a", "b"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))

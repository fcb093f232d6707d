"""Verification of pairs of similar texts, and connected groups of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.llm.shingles import Shingler
from sentistream.session import cut_lineage

PERCENT = 75
BROADCAST_ROWS = 2_000_000  # ids of 8 bytes: 16 MB


def only(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The rows whose ``column`` is among ``ids``; short lists go to every executor, longer ones are joined by a shuffle."""
    small = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(ids) if small else ids, column, "left_semi")


def verified(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``pairs`` (left_id, right_id) whose shingle sets meet 100 * intersection >= percent * union, with their jaccard.

    ``texts`` has one row (id, text) per id.  Only texts that are in a pair are moved.
    """
    ids = pairs.select(F.explode(F.array("left_id", "right_id")).alias("id")).distinct()
    needed = only(texts, ids)
    joined = (pairs.join(needed.select(F.col("id").alias("left_id"), F.col("text").alias("left")), "left_id")
              .join(needed.select(F.col("id").alias("right_id"), F.col("text").alias("right")), "right_id"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sizes = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in zip(
                shingler.sets(batch.column("left")), shingler.sets(batch.column("right")), strict=True)]
            alike = [s > 0 and 100 * s >= percent * (n - s) for s, n in sizes]
            jaccard = [s / (n - s) if s else 0.0 for s, n in sizes]
            yield pa.RecordBatch.from_pydict({
                "left_id": batch.column("left_id"), "right_id": batch.column("right_id"),
                "jaccard": pa.array(jaccard, pa.float64())}).filter(pa.array(alike, pa.bool_()))

    return joined.select("left_id", "right_id", "left", "right").mapInArrow(
        check, "left_id long, right_id long, jaccard double")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (left_id, right_id): the smallest id that links lead to.

    Alternates between two steps until nothing changes: tie the larger neighbours of every id to its smallest neighbour,
    then tie its smaller ones to it.  Chains shorten by half, and no id gathers its neighbours in one place.
    """
    edges = cut_lineage(links.where("left_id <> right_id").select(
        F.greatest("left_id", "right_id").alias("u"), F.least("left_id", "right_id").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                  F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            tops = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(tops)
        before = state

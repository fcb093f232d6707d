"""Mixing document sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, so small sources gain.  The exponent is
found by bisection: the smallest one at which the entropy of the weights stays within a target and no source is repeated
more often than a limit.

The budget is the least that takes every document once: the source with the lowest gain is read once, the others are
repeated.  Within a source, documents are dealt into blocks and both blocks and documents are put into a random order.
Every source gives whole passes over that order and ends with a part of one that meets its budget to the document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentistream.session import cut_lineage

MAX_REPEATS = 2.0
BLOCK_DOCS = 1000
_STEPS = 16  # exponents tried in one pass over the sources; each pass narrows the interval as much
_PASSES = 5


def words(text: Column) -> Column:
    """Number of words of a text, the measure of tokens here; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, max_repeats: float, max_entropy: float | None) -> float:
    """Smallest exponent in [0, 1] for ``shares`` (column share, positive) that keeps both limits."""
    low, high = 0.0, 1.0

    def allowed(points: list[float]) -> list[bool]:
        sums = [F.sum(F.pow("share", F.lit(a))) for a in points] + [F.sum(F.pow("share", F.lit(a)) * F.log("share")) for a in points]
        row = shares.agg(F.min("share"), F.max("share"), *sums).first()
        out = []
        for i, a in enumerate(points):
            z, moment = row[2 + i], row[2 + len(points) + i]
            entropy = math.log(z) - a * moment / z
            out.append((row[0] / row[1]) ** (a - 1) <= max_repeats + 1e-12 and (max_entropy is None or entropy <= max_entropy))
        return out

    for _ in range(_PASSES):
        points = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        good = allowed(points)
        at = next((i for i, ok in enumerate(good) if ok), _STEPS)
        if not at:
            return points[0]
        low, high = points[at - 1], points[at]
    return high


def mix(docs: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None, seed: int = 0,
        text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row per reading of a document, and the columns of the plan:

    mix_weight (its source's share of the mixed tokens), mix_epoch (1 for the first reading), mix_block and mix_place
    (sort an epoch by them for its random order).  Every row is read at least once.  Rows without a source form a source
    of their own; texts without words weigh nothing and are read once in a source that has no words at all.
    """
    given = docs.columns
    docs = docs.toDF(*[f"c{i}" for i in range(len(given))])  # so that no column clashes with those of the plan
    text, source, key = (f"c{given.index(name)}" for name in (text, source, key))
    named = docs.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit(""))).withColumn(
        "_none", F.col(source).isNull()).withColumn("_n", words(F.col(text)))
    here = ["_source", "_none"]
    rows = docs.count()
    n_blocks = max(1, -(-rows // BLOCK_DOCS))
    dealt = named.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_blocks)))

    blocks = cut_lineage(dealt.groupBy(*here, "_block").agg(F.sum("_n").alias("tokens")))
    sources = blocks.groupBy(*here).agg(F.sum("tokens").alias("total"))
    everything = sources.agg(F.sum("total")).first()[0] or 0
    shares = sources.where("total > 0").withColumn("share", F.col("total") / F.lit(max(everything, 1)))
    exponent = find_exponent(shares, max_repeats, max_entropy) if everything else 1.0
    summed = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    weights = shares.select(*here, "total", (F.pow("share", F.lit(exponent)) / F.lit(summed[0] or 1.0)).alias("weight"),
                            F.pow(F.col("share") / F.lit(summed[1] or 1.0), F.lit(exponent - 1)).alias("repeats"))

    order = F.xxhash64(F.lit(seed), F.lit("block"), "_block")
    before = Window.partitionBy(*here).orderBy(order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (blocks.join(weights, here, "left")
              .select(*here, "_block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_before"), "total",
                      F.coalesce("weight", F.lit(0.0)).alias("weight"), F.coalesce("repeats", F.lit(1.0)).alias("repeats")))

    inside = Window.partitionBy(*here, "_block").orderBy(F.xxhash64(F.lit(seed), F.lit("row"), key), key)
    until = inside.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (dealt.withColumn("mix_place", F.row_number().over(inside)).withColumn("_until", F.coalesce(F.sum("_n").over(until), F.lit(0)))
              .join(placed, [*here, "_block"]))
    whole = F.floor(F.col("repeats") + 1e-9)
    in_last = F.col("_before") + F.col("_until") < (F.col("repeats") - whole - 1e-9) * F.col("total")
    readings = (whole + F.coalesce(in_last, F.lit(False)).cast("int")).cast("int")
    return (ranked.withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), readings)))
            .select(*[F.col(c).alias(name) for c, name in zip(docs.columns, given, strict=True)], F.col("weight").alias("mix_weight"), "mix_epoch",
                    F.xxhash64(F.lit(seed), "mix_epoch", "_source", "_block").alias("mix_block"), "mix_place"))

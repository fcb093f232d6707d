"""Multinomial naive Bayes as aggregation (training) and a broadcast join (scoring).

The model is a table ``(label, idx, total)``: ``total`` is S_cj, the sum of
feature ``idx`` over records of class ``label``, and the row ``idx = -1``
holds n_c, the class's record count.  The state is additive, so training on
any split of the data and summing gives the same model, and an incremental
update is a ``union`` plus a ``groupBy``.

Scores follow  ln(n_c / sum n) + sum_j x_j ln((S_cj + alpha) / (sum_j S_cj + alpha D)),
with the denominator running over all D buckets, seen or not.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream import CLASSES, N_FEATURES

ALPHA = 0.1
COUNT_IDX = -1


def class_rows(spark: SparkSession) -> DataFrame:
    """One zero count row per class, so that a class without records still has its row."""
    rows = [F.struct(F.lit(c).cast("bigint").alias("label"), F.lit(COUNT_IDX).alias("idx"), F.lit(0.0).alias("total")) for c in CLASSES]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def nb_sums(features: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per-class feature sums and record counts of a featurized table.

    With ``group`` (e.g. ``["seq"]``) the sums are kept apart per group value.
    """
    group = group or []
    itself = F.array(F.struct(F.lit(COUNT_IDX).alias("idx"), F.lit(1.0).alias("value")))
    entries = features.select(*group, "label", F.explode(F.concat(itself, "features")).alias("f"))
    return entries.groupBy(*group, "label", F.col("f.idx").alias("idx")).agg(F.sum("f.value").alias("total"))


def merge(*states: DataFrame) -> DataFrame:
    """Add naive Bayes states (or state deltas) key by key."""
    spark = states[0].sparkSession
    union = class_rows(spark)
    for state in states:
        union = union.unionByName(state.select("label", "idx", "total"))
    return (union.groupBy("label", "idx").agg(F.sum("total").alias("total"))
            .where((F.col("idx") == COUNT_IDX) | (F.col("total") > 0)))


def train(features: DataFrame) -> DataFrame:
    """The naive Bayes model of a featurized table (every row counts)."""
    return merge(nb_sums(features))


@dataclass(frozen=True)
class NBScorer:
    """What scoring needs: a per-bucket table of log-probability adjustments,
    small enough to broadcast (at most one row per bucket), and four scalars."""

    adjust: DataFrame  # idx, adj0, adj4: ln theta_cj - default_c for seen (c, j)
    log_prior: dict
    default: dict

    def score_columns(self, sx: F.Column, s_adj: dict) -> dict:
        """Score columns per class from sum(x) and sum(x * adj_c)."""
        out = {}
        for c in CLASSES:
            if self.log_prior[c] is None:
                out[c] = F.lit(None).cast("double")
            else:
                out[c] = F.lit(self.log_prior[c]) + F.lit(self.default[c]) * sx + s_adj[c]
        return out

    def prediction(self, scores: dict) -> F.Column:
        """Higher score wins; scores equal to 9 places tie and give the lower label.
        A class without training records never wins."""
        lo, hi = CLASSES
        if self.log_prior[hi] is None:
            return F.lit(lo).cast("bigint")
        if self.log_prior[lo] is None:
            return F.lit(hi).cast("bigint")
        return F.when(F.round(scores[hi], 9) > F.round(scores[lo], 9), F.lit(hi)).otherwise(F.lit(lo)).cast("bigint")


def scorer(model: DataFrame, alpha: float = ALPHA, n_features: int = N_FEATURES) -> NBScorer:
    """Prepare a model table for scoring.  Only per-class scalars reach the driver."""
    stats = {r["label"]: (r["n"], r["mass"]) for r in model.groupBy("label").agg(
        F.sum(F.when(F.col("idx") == COUNT_IDX, F.col("total"))).alias("n"),
        F.sum(F.when(F.col("idx") >= 0, F.col("total"))).alias("mass")).collect()}
    n_total = sum((stats.get(c, (0.0, 0.0))[0] or 0.0) for c in CLASSES)
    log_prior, default, denom = {}, {}, {}
    for c in CLASSES:
        n_c, mass_c = stats.get(c, (0.0, 0.0))
        n_c, mass_c = n_c or 0.0, mass_c or 0.0
        log_prior[c] = math.log(n_c / n_total) if n_c > 0 else None
        denom[c] = mass_c + alpha * n_features
        default[c] = math.log(alpha / denom[c])
    seen = model.where(F.col("idx") >= 0)
    adj = {c: F.sum(F.when(F.col("label") == c, F.log((F.col("total") + alpha) / F.lit(denom[c])) - F.lit(default[c])))
           for c in CLASSES}
    adjust = seen.groupBy("idx").agg(*[F.coalesce(adj[c], F.lit(0.0)).alias(f"adj{c}") for c in CLASSES])
    return NBScorer(adjust, log_prior, default)


def indicative_terms(model: DataFrame, vocab: DataFrame, k: int = 20, min_count: int = 5,
                     alpha: float = ALPHA, n_features: int = N_FEATURES) -> DataFrame:
    """Per class, the ``k`` buckets whose smoothed log-probability most exceeds the
    other class's, named by their most frequent stem.

    ``vocab`` holds ``(stem, idx, n)``; only buckets seen at least ``min_count``
    times take part.  The ranking window is partitioned by class and holds at
    most one row per bucket.
    """
    lo, hi = CLASSES
    mass = model.where(F.col("idx") >= 0).groupBy("label").agg(F.sum("total").alias("mass"))
    denom = {r["label"]: r["mass"] + alpha * n_features for r in mass.collect()}
    for c in CLASSES:
        denom.setdefault(c, alpha * n_features)
    seen = model.where(F.col("idx") >= 0).groupBy("idx").agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == c, F.col("total"))), F.lit(0.0)).alias(f"s{c}") for c in CLASSES])
    logp = {c: F.log((F.col(f"s{c}") + alpha) / F.lit(denom[c])) for c in CLASSES}
    names = (vocab.where(F.col("idx").isNotNull()).groupBy("idx", "stem").agg(F.sum("n").alias("n"))
             .groupBy("idx").agg(F.max_by("stem", F.struct("n", F.col("stem"))).alias("stem"),
                                 F.sum("n").alias("n")))
    scored = seen.join(names, "idx").where(F.col("n") >= min_count).select(
        "idx", "stem", "n", (logp[hi] - logp[lo]).alias("ratio"))
    both = (scored.select(F.lit(hi).cast("bigint").alias("label"), "idx", "stem", "n", F.col("ratio").alias("log_ratio"))
            .unionByName(scored.select(F.lit(lo).cast("bigint").alias("label"), "idx", "stem", "n",
                                       (-F.col("ratio")).alias("log_ratio"))))
    w = Window.partitionBy("label").orderBy(F.col("log_ratio").desc(), F.col("stem"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "stem", "idx", "n", "log_ratio"))

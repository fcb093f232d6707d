"""Score featurized records with every model in one pass.

The models are joined into one table keyed by bucket (at most one row per
bucket, so its size is bounded by the feature width and it is broadcast).
Each record's entries are exploded, joined, and summed back per record; the
sum combines map-side because a record's entries share a partition.  All
models are scored by the same scan, join and aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream import CLASSES, N_FEATURES
from sentistream.operators.features import RID
from sentistream.operators.naive_bayes import ALPHA, COUNT_IDX, NBScorer

LINEAR_MODELS = ("sgd", "perceptron", "pa")
BIAS_IDX = -1


def score(features: DataFrame, keep: list[str], nb: NBScorer | None = None,
          linear: DataFrame | None = None, linear_models: tuple[str, ...] = LINEAR_MODELS) -> DataFrame:
    """Predictions in long form: ``model``, ``keep`` columns and ``prediction``.

    ``linear`` is a weight table ``(model, idx, weight)`` whose ``idx = -1`` row is
    the intercept; its prediction is 4 when w.x + b > 0, else 0.
    """
    tables = []
    if nb is not None:
        tables.append(nb.adjust)
    biases = {}
    if linear is not None:
        biases = {r["model"]: r["weight"] for r in linear.where(F.col("idx") == BIAS_IDX).collect()}
        pivot = (linear.where(F.col("idx") >= 0).groupBy("idx")
                 .agg(*[F.sum(F.when(F.col("model") == m, F.col("weight"))).alias(f"w_{m}") for m in linear_models]))
        tables.append(pivot)
    model_table = tables[0]
    for t in tables[1:]:
        model_table = model_table.join(t, "idx", "full_outer")
    entries = features.select(RID, *keep, F.explode_outer("features").alias("f"))
    joined = entries.join(F.broadcast(model_table), F.col("f.idx") == model_table["idx"], "left")
    value = F.coalesce(F.col("f.value"), F.lit(0.0))
    sums = [F.sum(value).alias("sx")]
    if nb is not None:
        sums += [F.sum(value * F.coalesce(F.col(f"adj{c}"), F.lit(0.0))).alias(f"sadj{c}") for c in CLASSES]
    if linear is not None:
        sums += [F.sum(value * F.coalesce(F.col(f"w_{m}"), F.lit(0.0))).alias(f"dot_{m}") for m in linear_models]
    per_record = joined.groupBy(RID).agg(*[F.first(c).alias(c) for c in keep], *sums)

    lo, hi = CLASSES
    preds = []
    if nb is not None:
        scores = nb.score_columns(F.col("sx"), {c: F.col(f"sadj{c}") for c in CLASSES})
        preds.append(F.struct(F.lit("nb").alias("model"), nb.prediction(scores).alias("prediction")))
    if linear is not None:
        for m in linear_models:
            margin = F.col(f"dot_{m}") + F.lit(biases.get(m) or 0.0)
            pred = F.when(margin > 0, F.lit(hi)).otherwise(F.lit(lo)).cast("bigint")
            preds.append(F.struct(F.lit(m).alias("model"), pred.alias("prediction")))
    return (per_record.select(RID, *keep, F.explode(F.array(*preds)).alias("p"))
            .select(F.col("p.model").alias("model"), RID, *keep, F.col("p.prediction").alias("prediction")))


@dataclass(frozen=True)
class History:
    """How saved versions came about: what each ``version`` added to naive Bayes ``(version, label, idx, total)`` and to the
    linear weights ``(version, model, idx, weight)``, and the factor ``(version, model, scale)`` it first gave the weights."""

    nb: DataFrame
    linear: DataFrame
    scales: DataFrame


def score_versions(features: DataFrame, keep: list[str], history: History, alpha: float = ALPHA,
                   n_features: int = N_FEATURES) -> DataFrame:
    """Score each record with the models of its own ``version``; the result is that of ``score``.

    No version is built as a whole.  The changes to a bucket, put in the order of versions and added up, give its value in
    every version that a record asks for.  A bucket has at most one row per version there, however many records hold it.
    Linear weights are divided by the running product of the versions' factors before they are added up.
    """
    upto = Window.orderBy("version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    logs = history.scales.select("version", "model", F.sum(F.log("scale")).over(
        Window.partitionBy("model").orderBy("version")).alias("log_scale"))
    unscaled = F.when(F.col("idx") == BIAS_IDX, F.col("weight")).otherwise(F.col("weight") * F.exp(-F.col("log_scale")))
    linear = history.linear.join(logs, ["version", "model"]).select("version", "idx", F.col("model").alias("part"), unscaled.alias("value"))
    changes = linear.unionByName(history.nb.select("version", "idx", F.col("label").cast("string").alias("part"), F.col("total").alias("value")))
    parts = [*map(str, CLASSES), *LINEAR_MODELS]
    wide = changes.groupBy("version", "idx").agg(*[F.coalesce(F.sum(F.when(F.col("part") == p, F.col("value"))), F.lit(0.0)).alias(f"v_{p}")
                                                   for p in parts])

    # one row per version: what holds for all its buckets
    is_count = F.col("idx") == COUNT_IDX
    per_version = wide.groupBy("version").agg(
        *[F.sum(F.when(is_count, F.col(f"v_{p}")).otherwise(0.0)).alias(f"at_{p}") for p in parts],
        *[F.sum(F.when(is_count, 0.0).otherwise(F.col(f"v_{c}"))).alias(f"mass_{c}") for c in CLASSES])
    totals = per_version.select("version", *[F.sum(c).over(upto).alias(c) for c in per_version.columns if c != "version"])
    totals = totals.join(logs.groupBy("version").agg(*[F.max(F.when(F.col("model") == m, F.col("log_scale"))).alias(f"log_{m}")
                                                       for m in LINEAR_MODELS]), "version")

    entries = features.select(RID, "version", *keep, F.explode_outer("features").alias("f")).select(
        RID, "version", *keep, F.col("f.idx").alias("idx"), F.coalesce("f.value", F.lit(0.0)).alias("x"))
    asked = entries.where("idx IS NOT NULL").select("version", "idx").distinct().withColumn("asked", F.lit(True))
    in_bucket = Window.partitionBy("idx").orderBy("version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = (wide.where(~is_count).unionByName(asked, allowMissingColumns=True)
              .select("version", "idx", "asked", *[F.coalesce(F.sum(f"v_{p}").over(in_bucket), F.lit(0.0)).alias(f"v_{p}") for p in parts])
              .where("asked").drop("asked"))
    sums = entries.join(values, ["version", "idx"], "left").groupBy(RID).agg(
        F.first("version").alias("version"), *[F.first(c).alias(c) for c in keep], F.sum("x").alias("sx"),
        *[F.sum(F.col("x") * F.log(F.coalesce(f"v_{c}", F.lit(0.0)) + alpha)).alias(f"sum_{c}") for c in CLASSES],
        *[F.sum(F.col("x") * F.coalesce(f"v_{m}", F.lit(0.0))).alias(f"sum_{m}") for m in LINEAR_MODELS])

    lo, hi = CLASSES
    nb = {c: F.when(F.col(f"at_{c}") > 0, F.round(F.log(F.col(f"at_{c}") / (F.col(f"at_{lo}") + F.col(f"at_{hi}"))) + F.col(f"sum_{c}")
                                                  - F.col("sx") * F.log(F.col(f"mass_{c}") + alpha * n_features), 9)) for c in CLASSES}
    upper = {"nb": F.when(nb[lo].isNull(), nb[hi].isNotNull()).otherwise(F.coalesce(nb[hi] > nb[lo], F.lit(False)))}
    upper |= {m: F.exp(f"log_{m}") * F.col(f"sum_{m}") + F.col(f"at_{m}") > 0 for m in LINEAR_MODELS}
    found = F.array(*[F.struct(F.lit(m).alias("model"), F.when(up, hi).otherwise(lo).cast("bigint").alias("prediction")) for m, up in upper.items()])
    return (sums.join(totals, "version").select(RID, *keep, F.explode(found).alias("p"))
            .select("p.model", RID, *keep, "p.prediction"))

"""The linear classifiers trained by averaged steps, with joins and aggregations only.

Every record of a batch takes one step (see ``linear``) from the weights before the batch; the next batch starts from the
mean of the results:

    w' = s w + (sum of u_i x_i) / n

So the weights depend neither on the order of a batch's records nor on how they are partitioned, and a busy batch is as
parallel as any aggregation.  SGD's step counter stays the same within a batch.  The intercept is an entry ``idx = -1`` of
every record with the value 1.

Each batch leaves a scale factor and a sparse delta, as in ``linear``; they are one saved version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentistream import CLASSES
from sentistream.operators.features import RID
from sentistream.operators.linear import BIAS_IDX, MODELS, LinearFold, LinearSpec, batch_sizes, empty_weights, load
from sentistream.session import cut_lineage

META = "model string, seq long, n_rows long, scale double"


def _steps(spec: LinearSpec, eta: float) -> dict[str, Column]:
    """Step u of each model for a record with label ``y``, scores ``z_<model>`` and squared length ``xx``."""
    y, margin = F.col("y"), {m: F.col("y") * F.col(f"z_{m}") for m in MODELS}
    slope = F.when(margin["sgd"] >= 1, 0.0).when(margin["sgd"] >= -1, 2 * (1 - margin["sgd"])).otherwise(4.0)
    return {"sgd": eta * y * slope, "perceptron": F.when(F.round(margin["perceptron"], 9) <= 0, y).otherwise(0.0),
            "pa": y * F.greatest(F.lit(0.0), 1 - margin["pa"]) / (F.col("xx") + 1 / (2 * spec.pa_c))}


def fold(feats: DataFrame, path: str, spec: LinearSpec = LinearSpec()) -> LinearFold:
    """Train over ``feats`` (``_rid, seq, label, features``) batch by batch and save a version for each under ``path``.

    Only the weights are broadcast, at most one row per bucket.  Batches without records don't exist; an empty table gives
    no version.
    """
    spark = feats.sparkSession
    term = "struct<idx:int,value:double>"
    own = F.array(F.struct(F.lit(BIAS_IDX).alias("idx"), F.lit(1.0).alias("value")).cast(term))
    (feats.select(RID, "seq", F.when(F.col("label") == CLASSES[1], 1.0).otherwise(-1.0).alias("y"), F.inline(F.concat(own, "features")))
     .write.partitionBy("seq").parquet(f"{path}/entries"))
    entries = spark.read.schema(f"{RID} long, y double, idx int, value double, seq long").parquet(f"{path}/entries")
    weights, seen, meta = empty_weights(spark), 0, []
    for seq, n in batch_sizes(feats):
        here = entries.where(F.col("seq") == seq)
        wide = weights.groupBy("idx").agg(*[F.sum(F.when(F.col("model") == m, F.col("weight"))).alias(f"w_{m}") for m in MODELS])
        scores = here.join(F.broadcast(wide), "idx", "left").groupBy(RID).agg(
            F.first("y").alias("y"), F.sum(F.when(F.col("idx") >= 0, F.col("value") * F.col("value")).otherwise(0.0)).alias("xx"),
            *[F.sum(F.col("value") * F.coalesce(f"w_{m}", F.lit(0.0))).alias(f"z_{m}") for m in MODELS])
        eta = 1 / (spec.alpha * (1000 + seen))
        steps = scores.select(RID, *[u.alias(f"u_{m}") for m, u in _steps(spec, eta).items()])
        part = F.when(F.col("idx") == BIAS_IDX, spec.intercept_decay).otherwise(F.col("value")) / n
        moved = here.join(steps, RID).groupBy("idx").agg(*[F.sum(part * F.col(f"u_{m}")).alias(m) for m in MODELS])
        (moved.select("idx", F.explode(F.create_map(*[c for m in MODELS for c in (F.lit(m), F.col(m))])).alias("model", "delta"))
         .where((F.col("delta") != 0) | (F.col("idx") == BIAS_IDX)).write.parquet(f"{path}/deltas/seq={seq}"))
        delta = spark.read.parquet(f"{path}/deltas/seq={seq}").withColumn("seq", F.lit(seq))
        added = [(m, seq, n, 1 - eta * spec.alpha if m == "sgd" else 1.0) for m in MODELS]
        weights = cut_lineage(load(weights, delta, spark.createDataFrame(added, META)))
        meta += added
        seen += n
    spark.createDataFrame(meta, META).write.parquet(f"{path}/meta")
    deltas = spark.read.parquet(f"{path}/deltas") if meta else weights.select("model", F.lit(0).alias("seq"), "idx", F.col("weight").alias("delta"))
    return LinearFold(deltas.select("model", F.col("seq").cast("long").alias("seq"), "idx", "delta"), spark.read.parquet(f"{path}/meta"))

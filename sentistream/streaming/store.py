"""Versioned model storage on Parquet.

Every non-empty batch writes one *version*, numbered by the batch's ``seq``.
A version holds only what the batch changed:

* ``nb/``           naive Bayes sums added by the batch ``(label, idx, total)``;
* ``linear/``       linear deltas ``(model, idx, delta)`` and ``linear_meta/``
  scale factors ``(model, scale, n_rows)``  (w_v = scale_v w_{v-1} + delta_v);
* ``kmeans/``       centre deltas ``(cluster, idx, delta)`` and ``kmeans_meta/``
  ``(cluster, m, n, scale)``; version 0 holds the seeds;
* ``versions/``     one summary row per version, written last.

Each micro-batch is one *commit*, named by its id in the stream, so one store
belongs to one stream checkpoint.  Every attempt at a commit writes to folders
of its own; the summary rows, one file written last, name the attempt.  A
version exists only once its summary row does, and the newest attempt of a
commit counts.  A batch that dies half-way leaves nothing visible, and a
repeated one replaces what it had written.  An interval that is spread over
two micro-batches gets a version from each.

Every ``snapshot_every`` versions the full state is also written under
``snapshots/``, again with a row that names the complete ones; loading version
v starts from the newest snapshot at or below v and adds only the later
deltas, so the cost of a load does not grow with the age of the stream.
Loading is one aggregation (naive Bayes sums add; linear and centre deltas are
scaled by the later versions' factors).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sentistream import CLASSES
from sentistream.operators import kmeans, linear, naive_bayes
from sentistream.operators.scoring import History

ARCHIVE = -1  # number of the commit that holds the state a stream starts from


def write_attempt(df: DataFrame, path: str, attempt: str) -> None:
    """Write ``df`` to the folder of one attempt."""
    df.write.parquet(f"{path}/attempt={attempt}")


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_newest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows written per micro-batch, only those of the last micro-batch that wrote their ``keys``."""
    rows = spark.read.parquet(path)
    last = rows.groupBy(*keys).agg(F.max("stream_batch").alias("stream_batch"))
    return rows.join(last, [*keys, "stream_batch"], "left_semi").drop("stream_batch")


class ModelStore:
    """The classifier and cluster versions kept under one folder."""

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versions -------------------------------------------------------------
    def _visible(self, kind: str) -> DataFrame | None:
        """Summary rows of the newest attempt of every commit (None when nothing was written yet)."""
        rows = read_or_none(self.spark, self.path(kind))
        if rows is None:
            return None
        newest = rows.groupBy("commit").agg(F.max("attempt").alias("attempt"))
        return rows.join(newest, ["commit", "attempt"], "left_semi")

    def new_attempt(self, commit: int, kind: str = "versions") -> str:
        """A name for the next attempt at ``commit``; it sorts after the earlier ones."""
        rows = read_or_none(self.spark, self.path(kind))
        earlier = rows.where(F.col("commit") == commit).select("attempt").distinct().count() if rows is not None else 0
        return f"c{commit}-{earlier:06d}-{uuid.uuid4().hex[:12]}"

    def publish(self, summary: DataFrame, commit: int, attempt: str, kind: str = "versions") -> None:
        """Make the versions in ``summary`` (one row each) visible, by one file."""
        write_attempt(summary.withColumn("commit", F.lit(commit).cast("bigint")).repartition(1), self.path(kind), attempt)

    def versions(self, kind: str = "versions") -> DataFrame | None:
        """Summaries of the complete versions (None when nothing was written yet)."""
        v = self._visible(kind)
        return v.drop("commit", "attempt") if v is not None else None

    def start_from(self, nb: DataFrame, weights: DataFrame, records: int) -> None:
        """Make a state that another job has trained on ``records`` records version 0, from which the stream goes on.

        Naive Bayes sums add up, linear weights carry over and the SGD step counter runs on.  A store that already holds a
        version is left as it is, so a restarted job doesn't take the state in twice.
        """
        if self.newest() is not None:
            return
        attempt, version = self.new_attempt(ARCHIVE), F.lit(0).cast("bigint").alias("version")
        write_attempt(nb.select(version, "label", "idx", "total"), self.path("nb"), attempt)
        write_attempt(weights.select(version, "model", "idx", F.col("weight").alias("delta")), self.path("linear"), attempt)
        write_attempt(self.spark.createDataFrame([(0, m, records, 1.0) for m in linear.MODELS],
                                                 "version long, model string, n_rows long, scale double"), self.path("linear_meta"), attempt)
        count = {c: F.coalesce(F.sum(F.when((F.col("idx") == naive_bayes.COUNT_IDX) & (F.col("label") == c), F.col("total"))), F.lit(0.0))
                 .cast("bigint") for c in CLASSES}
        seen = F.lit(records).cast("bigint")
        self.publish(nb.agg(count[CLASSES[0]].alias("n_neg"), count[CLASSES[1]].alias("n_pos"),
                            F.coalesce(F.sum(F.when(F.col("idx") >= 0, F.col("total"))), F.lit(0.0)).alias("mass"))
                     .select(version, F.lit(None).cast("bigint").alias("batch_no"), seen.alias("records"), seen.alias("rows_seen"),
                             "n_neg", "n_pos", "mass", seen.alias("t")), ARCHIVE, attempt)

    def versions_before(self, intervals: DataFrame) -> DataFrame:
        """``intervals`` (one row per ``batch_no``) with the newest ``version`` made only from earlier intervals, or null."""
        saved = self.versions()
        if saved is None:
            return intervals.withColumn("version", F.lit(None).cast("bigint"))
        # a version holds all intervals up to its own; the state a stream started from holds none
        upto = F.max("batch_no").over(Window.orderBy("version"))
        ends = saved.select("version", F.coalesce(upto, F.lit(-2**63)).alias("batch_no"), F.lit(1).alias("_saved"))
        asked = intervals.withColumn("_saved", F.lit(0))
        earlier = Window.orderBy("batch_no", "_saved", "version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        both = asked.withColumn("version", F.lit(None).cast("bigint")).unionByName(ends, allowMissingColumns=True)
        return (both.withColumn("version", F.last("version", ignorenulls=True).over(earlier))
                .where("_saved = 0").drop("_saved"))

    def history(self, first: int) -> History:
        """The changes that lead to every version from ``first`` on, counted from the newest snapshot before it."""
        parts = []
        for name, value in (("nb", "total"), ("linear", "weight")):
            at, state = self._snapshot(name, "versions", first)
            changes = self._part(name, "versions", None, after=at)
            if value == "weight":
                changes = changes.withColumnRenamed("delta", value)
                scales = self._part("linear_meta", "versions", None, after=at).select("model", "version", "scale")
                if at is not None:
                    scales = scales.unionByName(self.spark.createDataFrame([(m, at, 1.0) for m in linear.MODELS], scales.schema))
            parts.append(changes if state is None else changes.unionByName(state.withColumn("version", F.lit(at).cast("bigint"))))
        return History(*parts, scales)

    def last_before(self, commit: int, kind: str = "versions"):
        """The newest summary row of the commits before ``commit``, or None."""
        v = self._visible(kind)
        if v is None:
            return None
        return v.where(F.col("commit") < commit).orderBy(F.col("version").desc()).limit(1).first()

    def newest(self, kind: str = "versions"):
        v = self.versions(kind)
        if v is None:
            return None
        return v.orderBy(F.col("version").desc()).limit(1).first()

    def _part(self, name: str, kind: str, upto: int | None, after: int | None = None) -> DataFrame | None:
        complete = self._visible(kind)
        data = read_or_none(self.spark, self.path(name))
        if complete is None or data is None:
            return None
        if upto is not None:
            complete = complete.where(F.col("version") <= upto)
        if after is not None:
            complete = complete.where(F.col("version") > after)
        return data.join(complete.select("version", "attempt"), ["version", "attempt"], "left_semi").drop("attempt")

    # -- snapshots ------------------------------------------------------------
    def _snapshot(self, name: str, kind: str, upto: int | None) -> tuple[int | None, DataFrame | None]:
        """The newest complete snapshot of ``name`` at or below ``upto``."""
        complete = read_or_none(self.spark, self.path(f"snapshots/{name}_complete"))
        newest = self.newest(kind)
        if complete is None or newest is None:
            return None, None
        limit = newest["version"] if upto is None else min(upto, newest["version"])
        row = complete.where(F.col("version") <= limit).orderBy(F.desc("version"), F.desc("attempt")).first()
        if row is None:
            return None, None
        return row["version"], self.spark.read.parquet(self.path(f"snapshots/{name}/attempt={row['attempt']}"))

    def _write_snapshot(self, name: str, state: DataFrame, version: int) -> None:
        attempt = f"v{version}-{uuid.uuid4().hex[:12]}"
        write_attempt(state, self.path(f"snapshots/{name}"), attempt)
        row = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"))
        write_attempt(row.repartition(1), self.path(f"snapshots/{name}_complete"), attempt)

    def snapshot_due(self, first: int, last: int) -> bool:
        """Whether versions ``first..last`` cross a multiple of ``snapshot_every``."""
        return last // self.snapshot_every > (first - 1) // self.snapshot_every

    def snapshot_classifiers(self, version: int) -> None:
        """Write the full naive Bayes and linear state as of ``version``."""
        from sentistream.session import cut_lineage

        self._write_snapshot("nb", cut_lineage(self.load_nb(version)), version)
        self._write_snapshot("linear", cut_lineage(self.load_linear(version)), version)

    def snapshot_kmeans(self, version: int) -> None:
        from sentistream.session import cut_lineage

        state = self.load_kmeans(version)
        if state is not None:
            self._write_snapshot("kmeans", cut_lineage(state), version)

    # -- naive Bayes ----------------------------------------------------------
    def load_nb(self, upto: int | None = None) -> DataFrame:
        """Naive Bayes state ``(label, idx, total)`` as of version ``upto`` (default newest)."""
        snap_v, snap = self._snapshot("nb", "versions", upto)
        part = self._part("nb", "versions", upto, after=snap_v)
        parts = [p.select("label", "idx", "total") for p in (snap, part) if p is not None]
        if not parts:
            return naive_bayes.merge(naive_bayes.class_rows(self.spark).limit(0))
        return naive_bayes.merge(*parts)

    # -- linear ---------------------------------------------------------------
    def load_linear(self, upto: int | None = None) -> DataFrame:
        """Linear weights ``(model, idx, weight)`` as of version ``upto``."""
        snap_v, snap = self._snapshot("linear", "versions", upto)
        deltas = self._part("linear", "versions", upto, after=snap_v)
        meta = self._part("linear_meta", "versions", upto, after=snap_v)
        if deltas is None or meta is None:
            return snap if snap is not None else linear.empty_weights(self.spark)
        return linear.load(snap, deltas.withColumnRenamed("version", "seq"), meta.withColumnRenamed("version", "seq"))

    # -- k-means --------------------------------------------------------------
    def load_kmeans(self, upto: int | None = None) -> DataFrame | None:
        """Centres and sizes as of version ``upto`` (version 0 holds the seeds)."""
        snap_v, snap = self._snapshot("kmeans", "kmeans_versions", upto)
        deltas = self._part("kmeans", "kmeans_versions", upto, after=snap_v)
        meta = self._part("kmeans_meta", "kmeans_versions", upto, after=snap_v)
        if deltas is None or meta is None:
            return snap
        return kmeans.load(snap, deltas.withColumnRenamed("version", "seq"), meta.withColumnRenamed("version", "seq"))

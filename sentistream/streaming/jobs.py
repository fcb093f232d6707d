"""Structured Streaming jobs: each is a ``foreachBatch`` handler over a line stream.

A handler runs the same DataFrame functions as the table jobs on one
micro-batch.  A micro-batch may carry several capture intervals (when a
capture is replayed faster than real time); they are processed in
``batch_no`` order and each non-empty interval becomes one model version,
exactly as if every interval had been its own micro-batch.

Micro-batches may begin and end anywhere: more lines for an interval that an
earlier one has seen add to it.

Handlers are idempotent: a micro-batch delivered again (after a failure or
by an at-least-once sink) starts from the newest version of the micro-batches
before it and replaces its own versions with the same content.  Progress of
the source is kept in the query's checkpoint folder, so a restarted query
resumes with the next file and the models resume from their last version.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentistream import CLASSES
from sentistream.operators import basis, kmeans, linear, metrics, naive_bayes, svd
from sentistream.operators.envelopes import rejects, valid_records
from sentistream.operators.features import FeatureSpec, featurize, with_record_id
from sentistream.operators.scoring import score, score_versions
from sentistream.plans.frontend import LINE_KEEP, RECORD_KEYS
from sentistream.plans.training import LINE_ORDER, MODEL_NAMES, batch_report, number_batches
from sentistream.session import cut_lineage
from sentistream.sources.lines import interval_of, read_line_stream, spread
from sentistream.streaming.store import ModelStore, read_or_none, write_attempt, write_partitions

LO, HI = CLASSES
SEEDS = -1  # number of the commit that holds the first centres


def _with_interval(lines: DataFrame, interval_s: int) -> DataFrame:
    if interval_s == 5:
        return lines
    return lines.withColumn("batch_no", interval_of(F.col("received_at"), interval_s))


def batch_features(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Valid records of one micro-batch, featurized, with lineage cut."""
    return cut_lineage(featurize(with_record_id(valid_records(lines)), LINE_KEEP, spec))


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as its own partition, replacing an earlier
    delivery of the same micro-batch (intervals stay a column)."""
    write_partitions(df.withColumn("stream_batch", F.lit(batch_id).cast("bigint")), path, "stream_batch")


def write_running(spark: SparkSession, counts: str, path: str, group: list[str], batch_id: int) -> DataFrame:
    """Add up the counts that micro-batches have written to ``counts``, and write their running sums over the intervals.

    Sums are written from the first interval on that this micro-batch holds, since lines may arrive late or in parts; of
    several sums for an interval, that of the last micro-batch is right.  Returns the counts of this micro-batch's intervals.
    """
    parts = spark.read.parquet(counts).where(F.col("stream_batch") <= batch_id)
    cells = [c for c in parts.columns if c not in (*group, "batch_no", "stream_batch")]
    here = parts.where(F.col("stream_batch") == batch_id).select("batch_no").distinct()
    whole = cut_lineage(parts.groupBy(*group, "batch_no").agg(*[F.sum(c).alias(c) for c in cells]))
    so_far = Window.partitionBy(*group).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = whole.select(*group, "batch_no", *[F.sum(c).over(so_far).alias(c) for c in cells])
    first = here.agg(F.min("batch_no")).first()[0]
    write_batch_output(sums.where(F.col("batch_no") >= first), path, batch_id)
    return whole.join(here, "batch_no", "left_semi")


def quarantine(lines: DataFrame, path: str, batch_id: int) -> None:
    """Write the micro-batch's rejected pieces and records with their source line and reason."""
    write_batch_output(rejects(lines), path, batch_id)


def version_summaries(feats: DataFrame, nb_delta: DataFrame, prev) -> DataFrame:
    """One summary row per version: its own interval, and running totals that go on from the version ``prev``."""
    per_batch = (feats.groupBy("seq", "batch_no")
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.count_if(F.col("label") == LO).alias("neg"),
                      F.count_if(F.col("label") == HI).alias("pos"))
                 .join(nb_delta.where(F.col("idx") >= 0).groupBy("seq").agg(F.sum("total").alias("dmass")),
                       "seq", "left"))
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        F.col("seq").alias("version"), "batch_no", "records",
        (F.lit(prev["rows_seen"] if prev else 0) + F.sum("records").over(w)).alias("rows_seen"),
        (F.lit(prev["n_neg"] if prev else 0) + F.sum("neg").over(w)).alias("n_neg"),
        (F.lit(prev["n_pos"] if prev else 0) + F.sum("pos").over(w)).alias("n_pos"),
        (F.lit(prev["mass"] if prev else 0.0) + F.sum(F.coalesce("dmass", F.lit(0.0))).over(w)).alias("mass"),
        (F.lit(prev["t"] if prev else 0) + F.sum("records").over(w)).alias("t"))


def update_naive_bayes(store: ModelStore, feats: DataFrame) -> None:
    """Add every interval after the last saved one to the saved naive Bayes state, as one version each.

    ``feats`` may hold a whole capture: intervals that the store has are skipped.  So a job that was stopped goes on where it
    was when it is started again, and one that had ended changes nothing.
    """
    prev = store.newest()
    if prev:
        feats = feats.where(F.col("batch_no") > prev["batch_no"])
    first = prev["version"] + 1 if prev else 1
    feats = number_batches(cut_lineage(feats), "batch_no", first_seq=first)
    last = feats.agg(F.max("seq")).first()[0]
    if last is None:
        return
    delta = cut_lineage(naive_bayes.nb_sums(feats, ["seq"]))
    attempt = store.new_attempt(first)  # a run is named by its first version
    write_attempt(delta.withColumnRenamed("seq", "version"), store.path("nb"), attempt)
    store.publish(version_summaries(feats, delta, prev), first, attempt)
    if store.snapshot_due(first, last):
        store.snapshot_classifiers(last)


@dataclass
class TrainClassifiers:
    """Update naive Bayes and the three linear models from every non-empty interval."""

    store: ModelStore
    interval_s: int = 5
    linear_spec: linear.LinearSpec = field(default_factory=linear.LinearSpec)
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lines = _with_interval(lines, self.interval_s)
        quarantine(lines, self.store.path("quarantine"), batch_id)
        feats = batch_features(lines, self.feature_spec)
        if feats.isEmpty():
            return
        prev = self.store.last_before(batch_id)
        seq0 = prev["version"] if prev else 0
        feats = number_batches(feats, "batch_no", first_seq=seq0 + 1)
        nb_delta = cut_lineage(naive_bayes.nb_sums(feats, ["seq"]))
        start = self.store.load_linear(upto=seq0) if prev else None
        fold = linear.fold(feats, LINE_ORDER, self.linear_spec, start_weights=start,
                           start_t=prev["t"] if prev else 0)
        attempt = self.store.new_attempt(batch_id)
        for name, part in (("nb", nb_delta), ("linear", fold.deltas), ("linear_meta", fold.meta)):
            write_attempt(part.withColumnRenamed("seq", "version"), self.store.path(name), attempt)
        self.store.publish(version_summaries(feats, nb_delta, prev), batch_id, attempt)
        last = seq0 + feats.select("seq").distinct().count()
        if self.store.snapshot_due(seq0 + 1, last):
            self.store.snapshot_classifiers(last)


@dataclass
class TrainClusters:
    """Seed two centres from the first non-empty interval, update them with every
    later one, measure drift every ``period`` intervals and stop once settled."""

    store: ModelStore
    spec: kmeans.KMeansSpec = field(default_factory=kmeans.KMeansSpec)
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)
    stop_requested: bool = False

    def _stopped(self) -> bool:
        stop = read_or_none(self.store.spark, self.store.path("kmeans_stop"))
        return stop is not None and stop.limit(1).count() > 0

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if self._stopped():
            self.stop_requested = True
            return
        feats = batch_features(lines, self.feature_spec)
        if feats.isEmpty():
            return
        kind = "kmeans_versions"
        prev = self.store.last_before(batch_id, kind)
        seq0 = prev["version"] if prev else 0
        feats = number_batches(feats, "batch_no", first_seq=seq0 + 1)
        period = self.spec.period
        if prev is None:  # the seeds are a commit of their own, before all micro-batches
            attempt = self.store.new_attempt(SEEDS, kind)
            seeds = kmeans.seed_plus_plus(feats.where(F.col("seq") == 1), self.spec)
            write_attempt(seeds.select("cluster", "idx", F.col("value").alias("delta"),
                                       F.lit(0).cast("bigint").alias("version")), self.store.path("kmeans"), attempt)
            write_attempt(spark.createDataFrame([(k, 0.0, 0.0, 1.0, 0) for k in range(kmeans.K)],
                                                "cluster int, m double, n double, scale double, version bigint"),
                          self.store.path("kmeans_meta"), attempt)
            self.store.publish(spark.createDataFrame([(0, 0, None, None)],
                                                     "version long, batch_no long, drift0 double, drift1 double"),
                               SEEDS, attempt, kind)
        start = self.store.load_kmeans(upto=seq0)
        snap_seq = (seq0 // period) * period
        snapshot = self.store.load_kmeans(upto=snap_seq) if snap_seq >= period else None
        drifts = self.store.versions("kmeans_versions").where(F.col("drift0").isNotNull() & (F.col("version") <= seq0))
        last = drifts.orderBy(F.col("version").desc()).limit(1).first()
        last_drift = (last["drift0"], last["drift1"]) if last else (1.0, 1.0)
        fold = kmeans.fold(feats, LINE_ORDER, start, self.spec, start=start, start_seq=seq0,
                           snapshot=snapshot, last_drift=last_drift)
        attempt = self.store.new_attempt(batch_id, kind)
        write_attempt(fold.deltas.withColumnRenamed("seq", "version"), self.store.path("kmeans"), attempt)
        write_attempt(fold.meta.select("cluster", "m", "n", "scale", F.col("seq").alias("version")),
                      self.store.path("kmeans_meta"), attempt)
        drift = fold.drift.groupBy("seq").agg(F.max(F.when(F.col("cluster") == 0, F.col("drift"))).alias("drift0"),
                                              F.max(F.when(F.col("cluster") == 1, F.col("drift"))).alias("drift1"))
        trained = (feats.where(F.col("seq") <= fold.batches_trained).select("seq", "batch_no").distinct()
                   .join(drift, "seq", "left").select(F.col("seq").alias("version"), "batch_no", "drift0", "drift1"))
        self.store.publish(trained, batch_id, attempt, kind)
        if fold.batches_trained > seq0 and self.store.snapshot_due(seq0 + 1, fold.batches_trained):
            self.store.snapshot_kmeans(fold.batches_trained)
        if fold.converged:
            stop_batch = feats.where(F.col("seq") == fold.stop_seq).select("batch_no").first()[0]
            spark.createDataFrame([(fold.stop_seq, stop_batch)], "stop_seq long, batch_no long") \
                .write.mode("overwrite").parquet(self.store.path("kmeans_stop"))
            self.stop_requested = True


@dataclass
class EvaluateClassifiers:
    """Score every non-empty interval with the four saved models and report.

    Writes the per-interval report, the confusion counts and their running sums
    (one partition per micro-batch; ``read_newest`` reads the reports) and, when the ``horizon``-th non-empty interval arrives, the
    cumulative class-0 report once.  Scoring goes on afterwards.
    """

    store: ModelStore
    out_root: str
    pinned_version: int | None = None
    horizon: int = 80
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        from sentistream.plans.training import final_report

        spark = lines.sparkSession
        quarantine(lines, f"{self.out_root}/quarantine", batch_id)
        feats = batch_features(lines, self.feature_spec)
        if feats.limit(1).count() == 0:
            return
        nb = naive_bayes.scorer(self.store.load_nb(self.pinned_version))
        weights = cut_lineage(self.store.load_linear(self.pinned_version))
        preds = score(feats, LINE_KEEP, nb=nb, linear=weights)
        wide = cut_lineage(metrics.confusion_wide(preds, ["model", "batch_no"]))
        write_batch_output(wide, f"{self.out_root}/confusion", batch_id)
        whole = write_running(spark, f"{self.out_root}/confusion", f"{self.out_root}/running_confusion", ["model"], batch_id)
        write_batch_output(batch_report(whole), f"{self.out_root}/batch_report", batch_id)
        done = read_or_none(spark, f"{self.out_root}/report_at_horizon")
        if done is not None and done.limit(1).count() > 0:
            return
        seen = spark.read.parquet(f"{self.out_root}/confusion").select("batch_no").distinct()
        # the report is written once, from the first micro-batch that sees the horizon batch
        ranked = seen.select("batch_no", F.row_number().over(Window.orderBy("batch_no")).alias("rank"))
        at = ranked.where(F.col("rank") == self.horizon).first()
        if at is None:
            return
        upto = spark.read.parquet(f"{self.out_root}/confusion").where(F.col("batch_no") <= at["batch_no"])
        report = final_report(upto, ["model"]).withColumn("batch_no", F.lit(at["batch_no"]).cast("bigint"))
        report.write.mode("overwrite").parquet(f"{self.out_root}/report_at_horizon")


@dataclass
class ScoreWhileTraining:
    """Score every non-empty interval with the newest models made only from earlier intervals.

    The models are looked up anew in each micro-batch, so versions that a training stream saves meanwhile are picked up.  An
    interval's version depends on interval numbers, not on when it is scored; later training never changes it.  Intervals
    before the first version are counted but not scored.  ``read_scores`` reads the counts.
    """

    store: ModelStore
    path: str
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        feats = batch_features(lines, self.feature_spec)
        if feats.isEmpty():
            return
        sizes = feats.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"))
        known = cut_lineage(self.store.versions_before(sizes))
        model = F.explode(F.array(*[F.lit(m) for m in MODEL_NAMES])).alias("model")
        counts = known.select(model, "batch_no", "version", "n")
        first = known.agg(F.min("version")).first()[0]
        if first is None:
            counts = counts.withColumn("n_correct", F.lit(None).cast("bigint"))
        else:
            dated = feats.join(known.where("version IS NOT NULL").select("batch_no", "version"), "batch_no")
            correct = (score_versions(dated, LINE_KEEP, self.store.history(first)).groupBy("model", "batch_no")
                       .agg(F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")))
            counts = counts.join(correct, ["model", "batch_no"], "left")
        write_batch_output(counts, self.path, batch_id)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Per model and interval: the version used, the records and how many were classified as labelled."""
    return spark.read.parquet(path).groupBy("model", "batch_no").agg(
        F.max("version").alias("version"), F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"))


@dataclass
class AnalyzeClusters:
    """Assign every record to the saved centres, project each interval to 2-D,
    and keep label-by-cluster counts per interval and their running sums."""

    store: ModelStore
    out_root: str
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        feats = batch_features(lines, self.feature_spec)
        if feats.limit(1).count() == 0:
            return
        centres = self.store.load_kmeans()
        if centres is None:
            raise RuntimeError("no saved cluster model to analyse with")
        centres = cut_lineage(centres)
        assigned = kmeans.assign(feats, centres, LINE_KEEP)
        pcs = svd.project_batches(feats)
        points = assigned.join(pcs, "_rid").select("batch_no", "line_id", "piece_no", "rec_key", "pc1", "pc2",
                                                   "label", "cluster")
        points = cut_lineage(points)
        write_batch_output(points, f"{self.out_root}/points", batch_id)
        counts = points.groupBy("batch_no").agg(*[
            F.count_if((F.col("label") == lab) & (F.col("cluster") == k)).alias(f"n_{lab}_{k}")
            for lab in CLASSES for k in range(kmeans.K)])
        write_batch_output(counts, f"{self.out_root}/contingency", batch_id)
        write_running(lines.sparkSession, f"{self.out_root}/contingency", f"{self.out_root}/running_contingency", [], batch_id)


@dataclass
class WriteFeatures:
    """Featurize every micro-batch into a feature table partitioned by micro-batch."""

    path: str
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        feats = batch_features(lines, self.feature_spec)
        write_batch_output(feats.drop("_rid", "received_at"), self.path, batch_id)


@dataclass
class ProjectOnBasis:
    """Place every record on a saved map, so that points of all micro-batches can be compared."""

    basis_path: str
    version: int
    path: str
    feature_spec: FeatureSpec = field(default_factory=FeatureSpec)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        saved = basis.load(lines.sparkSession, self.basis_path, self.version)
        points = basis.project(batch_features(lines, self.feature_spec), saved, [*RECORD_KEYS, "label"])
        write_batch_output(points, self.path, batch_id)


@dataclass
class CaptureLines:
    """Keep the raw lines of every micro-batch, one partition per micro-batch id."""

    path: str

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        write_partitions(lines.withColumn("stream_batch", F.lit(batch_id).cast("bigint")), self.path, "stream_batch")


def start(spark: SparkSession, source_dir: str, handler, checkpoint: str, *,
          processing_time: str | None = "5 seconds", available_now: bool = False,
          max_files_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Start a line stream over ``source_dir`` (declared schema) into ``handler``; see ``start_lines``."""
    return start_lines(read_line_stream(spark, source_dir, max_files_per_trigger), handler, checkpoint,
                       processing_time=processing_time, available_now=available_now, name=name)


def start_lines(stream: DataFrame, handler, checkpoint: str, *, processing_time: str | None = "5 seconds",
                available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start any stream of lines (the columns of a capture) into ``handler``.

    Live capture folders use a processing-time trigger (5 s, or 15 s for the
    slower variant); a finished capture is replayed with ``available_now``.
    A micro-batch of few files is spread over all cores before it is decoded.
    """
    def handle(lines: DataFrame, batch_id: int) -> None:
        handler(spread(lines, ["line_id", "batch_no"]), batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery, handler=None, poll_s: float = 1.0) -> None:
    """Wait for an ``available_now`` query, stopping it early if the handler asks to."""
    while query.isActive:
        if handler is not None and getattr(handler, "stop_requested", False):
            query.stop()
            break
        query.awaitTermination(poll_s)
    if query.exception() is not None:
        raise query.exception()

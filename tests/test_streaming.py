"""Stream jobs replayed from files equal the table jobs; restarts and repeats change nothing.

All lines are made up for the test.
"""

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sentistream.operators import naive_bayes
from sentistream.operators.envelopes import valid_records
from sentistream.operators.features import featurize, with_record_id
from sentistream.plans.frontend import LINE_KEEP
from sentistream.streaming import jobs
from sentistream.streaming.store import ModelStore, read_newest
from tests.helpers import envelope, lines_df

WORDS = "love hate good bad happy sad sunny rainy great awful fun boring".split()


def _lines(spark, n=60, seed=1):
    rnd = random.Random(seed)
    rows = []
    for lid in range(1, n + 1):
        recs = {}
        for k in range(rnd.randint(1, 4)):
            lab = rnd.choice([0, 4])
            recs[str(k)] = (lab, " ".join(rnd.choice(WORDS[lab % 2::2] + WORDS[:2]) for _ in range(5)))
        value = envelope(recs) if lid % 9 else "{oops"
        rows.append((lid, 1 + lid // 3, value))
    return lines_df(spark, rows)


def _stage(lines, folder, n_files, clock):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines.repartitionByRange(n_files, "batch_no").write.mode("overwrite").parquet(tmp + "/p")
    os.makedirs(folder, exist_ok=True)
    for path in sorted(glob.glob(tmp + "/p/part-*.parquet")):
        clock[0] += 10
        target = os.path.join(folder, f"{clock[0]}-{os.path.basename(path)}")
        os.replace(path, target)
        os.utime(target, (clock[0], clock[0]))


def _nb_table(spark, lines):
    feats = featurize(with_record_id(valid_records(lines)), LINE_KEEP)
    return {(r.label, r.idx): round(r.total, 9) for r in naive_bayes.train(feats).collect()}


def _nb_store(store):
    return {(r.label, r.idx): round(r.total, 9) for r in store.load_nb().collect()}


def test_stream_equals_table_and_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = _lines(spark)
    clock = [1_000_000]
    cut = 10
    store = ModelStore(spark, work + "/models")
    _stage(lines.where(F.col("batch_no") <= cut), work + "/src", 2, clock)
    q = jobs.start(spark, work + "/src", jobs.TrainClassifiers(store), work + "/ckpt",
                   available_now=True, max_files_per_trigger=1)
    jobs.run_to_end(q)
    first_versions = store.versions().count()
    _stage(lines.where(F.col("batch_no") > cut), work + "/src", 2, clock)
    q = jobs.start(spark, work + "/src", jobs.TrainClassifiers(store), work + "/ckpt",
                   available_now=True, max_files_per_trigger=1)
    jobs.run_to_end(q)
    assert _nb_store(store) == _nb_table(spark, lines)
    n_batches = valid_records(lines).select("batch_no").distinct().count()
    versions = store.versions().orderBy("version").collect()
    assert [v.version for v in versions] == list(range(1, n_batches + 1))
    assert 0 < first_versions < n_batches
    assert versions[-1].rows_seen == valid_records(lines).count()


def test_redelivery_is_idempotent(spark):
    lines = _lines(spark, n=30, seed=2)
    once = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    twice = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    parts = [lines.where(F.col("batch_no") <= 5), lines.where(F.col("batch_no") > 5)]
    for i, part in enumerate(parts):
        jobs.TrainClassifiers(once)(part, i)
        jobs.TrainClassifiers(twice)(part, i)
        jobs.TrainClassifiers(twice)(part, i)
    listing = lambda s: [tuple(r) for r in s.versions().select("version", "batch_no", "rows_seen", "mass")
                         .orderBy("version").collect()]
    assert listing(once) == listing(twice)
    w1 = {(r.model, r.idx): round(r.weight, 9) for r in once.load_linear().collect()}
    w2 = {(r.model, r.idx): round(r.weight, 9) for r in twice.load_linear().collect()}
    assert w1 == w2 and w1


def test_snapshots_do_not_change_loads(spark):
    lines = _lines(spark, n=45, seed=4)
    plain = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), snapshot_every=10_000)
    snapped = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), snapshot_every=3)
    for i, part in enumerate([lines.where(F.col("batch_no") <= 6), lines.where(F.col("batch_no") > 6)]):
        jobs.TrainClassifiers(plain)(part, i)
        jobs.TrainClassifiers(snapped)(part, i)
    assert spark.read.parquet(snapped.path("snapshots/nb_complete")).select("version").distinct().count() >= 1
    for upto in (None, 4, 7):
        assert {(r.label, r.idx): round(r.total, 9) for r in plain.load_nb(upto).collect()} == \
            {(r.label, r.idx): round(r.total, 9) for r in snapped.load_nb(upto).collect()}
        assert {(r.model, r.idx): round(r.weight, 9) for r in plain.load_linear(upto).collect()} == \
            {(r.model, r.idx): round(r.weight, 9) for r in snapped.load_linear(upto).collect()}


def test_interval_split_over_micro_batches(spark):
    lines = _lines(spark, n=30, seed=5)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    parts = [lines.where("line_id <= 10"), lines.where("line_id > 10")]  # interval 4 holds lines 9 to 11
    for i, part in enumerate(parts):
        jobs.TrainClassifiers(store)(part, i)
    jobs.TrainClassifiers(store)(parts[1], 1)
    assert _nb_store(store) == _nb_table(spark, lines)
    versions = store.versions().orderBy("version").collect()
    assert [v.version for v in versions] == list(range(1, len(versions) + 1))
    assert versions[-1].rows_seen == valid_records(lines).count()
    assert [v.batch_no for v in versions].count(4) == 2

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (0, 1, 1):
        jobs.EvaluateClassifiers(store, out)(parts[i], i)
    seen = {r.batch_no: r["count"] for r in valid_records(lines).groupBy("batch_no").count().collect()}
    running = read_newest(spark, f"{out}/running_confusion", ["model", "batch_no"]).collect()
    assert len(running) == 4 * len(seen)
    assert all(r.n == sum(n for b, n in seen.items() if b <= r.batch_no) for r in running)
    report = read_newest(spark, f"{out}/batch_report", ["model", "batch_no"]).collect()
    assert all(r.n == seen[r.batch_no] for r in report) and len(report) == len(running)


def test_interrupted_attempt_stays_invisible(spark, monkeypatch):
    lines = _lines(spark, n=20, seed=6)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, second = lines.where("batch_no <= 4"), lines.where("batch_no > 4")
    jobs.TrainClassifiers(store)(first, 0)
    before = _nb_store(store)

    def fail(*args, **kwargs):
        raise OSError("stopped before the summary was written")

    with monkeypatch.context() as patched:
        patched.setattr(store, "publish", fail)
        with pytest.raises(OSError):
            jobs.TrainClassifiers(store)(second, 1)
    assert _nb_store(store) == before
    jobs.TrainClassifiers(store)(second, 1)
    assert _nb_store(store) == _nb_table(spark, lines)


def test_clusters_with_split_and_repeated_micro_batches(spark):
    lines = _lines(spark, n=30, seed=7)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    parts = [lines.where("line_id <= 10"), lines.where("line_id > 10")]
    for i in (0, 0, 1, 1):
        jobs.TrainClusters(store)(parts[i], i)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (0, 1, 1):
        jobs.AnalyzeClusters(store, out)(parts[i], i)
    versions = [v.version for v in store.versions("kmeans_versions").orderBy("version").collect()]
    assert versions == list(range(len(versions)))
    sizes = store.load_kmeans().where("idx = -1").agg(F.sum("value")).first()[0]
    assert sizes == valid_records(lines).count()
    running = read_newest(spark, f"{out}/running_contingency", ["batch_no"]).orderBy(F.desc("batch_no")).first()
    assert running.n_0_0 + running.n_0_1 + running.n_4_0 + running.n_4_1 == valid_records(lines).count()


def test_table_training_goes_on_where_it_stopped(spark):
    lines = _lines(spark, n=30, seed=6)
    feats = featurize(with_record_id(valid_records(lines)), LINE_KEEP)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), snapshot_every=4)
    jobs.update_naive_bayes(store, feats.where("batch_no <= 6"))
    part = store.newest()
    jobs.update_naive_bayes(store, feats)
    jobs.update_naive_bayes(store, feats)  # nothing is left to add
    versions = store.versions().orderBy("version").collect()
    batches = sorted(r.batch_no for r in feats.select("batch_no").distinct().collect())
    assert [(v.version, v.batch_no) for v in versions] == list(enumerate(batches, 1)) and part.batch_no == 6
    assert versions[-1].rows_seen == feats.count() == versions[-1].n_neg + versions[-1].n_pos
    assert _nb_store(store) == _nb_table(spark, lines)


def test_a_single_file_is_decoded_on_all_cores(spark):
    work, seen = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    rows = [(i, 1, envelope({"a": (0, f"word{i}")})) for i in range(20)]
    lines_df(spark, rows).coalesce(1).write.parquet(f"{work}/src")
    query = jobs.start(spark, f"{work}/src", lambda lines, _: seen.append((lines.rdd.getNumPartitions(), lines.count())),
                       f"{work}/checkpoint", available_now=True)
    jobs.run_to_end(query)
    assert seen == [(spark.sparkContext.defaultParallelism, 20)]

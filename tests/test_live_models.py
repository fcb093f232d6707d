"""Streams of bare or late lines, scoring while training goes on, and streams that start from trained models.

All lines are made up for the tests.
"""

import os
import tempfile

from pyspark.sql import functions as F

from sentistream.operators import naive_bayes
from sentistream.operators.envelopes import valid_records
from sentistream.operators.features import featurize, with_record_id
from sentistream.operators.scoring import score
from sentistream.plans.frontend import LINE_KEEP
from sentistream.plans.training import LINE_ORDER, number_batches, train_table
from sentistream.sources.lines import read_line_stream, read_text_lines, whole_intervals
from sentistream.streaming import jobs
from sentistream.streaming.store import ModelStore
from tests.helpers import T0, lines_df
from tests.test_streaming import _lines, _nb_store, _nb_table, _stage


def _features(lines):
    return featurize(with_record_id(valid_records(lines)), LINE_KEEP)


def _write_text(folder, name, values, second):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{v}\n" for v in values))
    os.utime(path, (T0.timestamp() + second,) * 2)
    os.replace(path, os.path.join(folder, name))


def test_bare_text_lines_train_the_same_models(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = _lines(spark, 40)
    values = [r.value for r in lines.orderBy("line_id").collect()]
    values[3] += "\r"
    values += values[:5]  # repeated lines count again
    store, src = ModelStore(spark, work + "/models"), work + "/src"

    def run():
        jobs.run_to_end(jobs.start_lines(read_text_lines(spark, src, 2), jobs.TrainClassifiers(store), work + "/ckpt", available_now=True))

    for i in range(3):
        _write_text(src, f"{i}.txt", values[i * 10 : i * 10 + 10], 7 * i)
    run()
    _write_text(src, "3.txt", values[30:], 40)
    run()
    expected = lines_df(spark, [(i, 1, v) for i, v in enumerate(values)])
    assert _nb_store(store) == _nb_table(spark, expected)
    assert [r.batch_no for r in store.versions().orderBy("version").collect()] == [1, 2, 3, 9]
    assert spark.read.parquet(store.path("quarantine")).count() == sum(v == "{oops" for v in values)


def test_late_lines_give_one_version_per_interval(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = _lines(spark, 60)
    store, src, clock = ModelStore(spark, work + "/models"), work + "/src", [1_000_000]
    columns = lines.columns
    late = lines.withColumn("own", F.col("batch_no")).withColumn("batch_no", F.col("batch_no") + F.col("line_id") % 12)
    end = lines_df(spark, [(0, 10_000, "")])
    for part in (late.where("batch_no <= 11"), late.where("batch_no > 11")):  # the job stops between the two
        _stage(part.withColumn("batch_no", F.col("own")).select(*columns), src, 2, clock)
        if clock[0] > 1_000_020:
            _stage(end, src, 1, clock)
        stream = whole_intervals(read_line_stream(spark, src, 1), "60 seconds", parts=2)
        jobs.run_to_end(jobs.start_lines(stream, jobs.TrainClassifiers(store), work + "/ckpt", available_now=True))
    found = [(r.version, r.batch_no, r.records) for r in store.versions().orderBy("version").collect()]
    expected = valid_records(lines).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert found == [(i + 1, r["batch_no"], r["count"]) for i, r in enumerate(expected)]
    assert _nb_store(store) == _nb_table(spark, lines)


def test_scores_use_the_newest_earlier_version(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store, clock = ModelStore(spark, work + "/models", snapshot_every=4), [1_000_000]
    train, test = _lines(spark, 45, seed=3).where("batch_no <> 6"), _lines(spark, 50, seed=4)
    handler = jobs.ScoreWhileTraining(store, work + "/scores")
    found = None
    for low, high in ((0, 8), (8, 99)):
        for lines, name, job in ((train, "train", jobs.TrainClassifiers(store)), (test, "test", handler)):
            _stage(lines.where(F.col("batch_no").between(low + 1, high)), f"{work}/{name}", 1, clock)
            jobs.run_to_end(jobs.start(spark, f"{work}/{name}", job, f"{work}/{name}-ckpt", available_now=True))
        before, found = found, {(r.model, r.batch_no): tuple(r)[2:] for r in jobs.read_scores(spark, work + "/scores").collect()}
        assert before is None or before.items() <= found.items()
    versions = {r.batch_no: r.version for r in store.versions().collect()}
    feats = _features(test).checkpoint()
    for batch in (r[0] for r in feats.select("batch_no").distinct().collect()):
        here = feats.where(F.col("batch_no") == batch)
        version = max((v for b, v in versions.items() if b < batch), default=None)
        if version is None:
            assert found["nb", batch] == (None, here.count(), None)
        elif batch % 3 == 0:
            predicted = score(here, LINE_KEEP, nb=naive_bayes.scorer(store.load_nb(version)), linear=store.load_linear(version))
            right = {r.model: r.n for r in predicted.groupBy("model").agg(F.count_if(F.expr("prediction = label")).alias("n")).collect()}
            assert {m: found[m, batch] for m in right} == {m: (version, here.count(), n) for m, n in right.items()}


def test_stream_goes_on_from_trained_models(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archive, live = _lines(spark, 20, seed=5), _lines(spark, 30, seed=6)
    trained = train_table(_features(archive), LINE_ORDER)
    store, clock = ModelStore(spark, work + "/models"), [1_000_000]
    for part in (live.where("batch_no <= 5"), live.where("batch_no > 5")):
        store.start_from(trained.nb, trained.weights(), trained.records)  # the second time it changes nothing
        _stage(part, work + "/src", 1, clock)
        jobs.run_to_end(jobs.start(spark, work + "/src", jobs.TrainClassifiers(store), work + "/ckpt", available_now=True))
    assert _nb_store(store) == _nb_table(spark, archive.unionByName(live))
    newest = store.newest()
    assert newest["t"] == newest["rows_seen"] == valid_records(archive).count() + valid_records(live).count()
    # the same batches in one go give the same weights
    both = number_batches(_features(archive), "batch_no").drop("seq").unionByName(
        _features(live).withColumn("batch_no", F.col("batch_no") + 1000).withColumn("_rid", F.col("_rid") + 2**40))
    at_once = {(r.model, r.idx): r.weight for r in train_table(both, LINE_ORDER).weights().collect()}
    found = {(r.model, r.idx): r.weight for r in store.load_linear().collect()}
    assert all(abs(found.get(k, 0.0) - at_once.get(k, 0.0)) < 1e-9 for k in found.keys() | at_once.keys())

"""Confusion metrics, gapless indexing and positional rejoin."""

from pyspark.sql import functions as F

from sentistream.operators import metrics
from sentistream.operators.relational import with_row_index, zip_by_position


def _preds(spark, matrix, batch=1):
    rows = []
    for (a, p), n in matrix.items():
        rows += [(batch, a, p)] * n
    return spark.createDataFrame(rows, "batch_no bigint, label bigint, prediction bigint")


def test_macro_and_class_metrics(spark):
    preds = _preds(spark, {(0, 0): 3, (0, 4): 1, (4, 0): 2, (4, 4): 4})
    wide = metrics.confusion_wide(preds, ["batch_no"])
    m = metrics.macro_metrics(wide)
    got = [round(v, 6) for v in wide.select(*[m[k] for k in ("precision", "recall", "f1", "accuracy")]).first()]
    assert got == [0.7, 0.708333, 0.69697, 0.7]
    c = metrics.class_metrics(wide)
    assert [round(v, 6) for v in wide.select(*[c[k] for k in ("precision", "recall", "f1", "accuracy")]).first()] \
        == [0.6, 0.75, 0.666667, 0.7]
    s = metrics.class_metrics(wide, swap_precision_recall=True)
    assert round(wide.select(s["precision"]).first()[0], 6) == 0.75


def test_one_class_batch(spark):
    wide = metrics.confusion_wide(_preds(spark, {(4, 4): 3}), ["batch_no"])
    m = metrics.macro_metrics(wide)
    assert list(wide.select(*[m[k] for k in ("precision", "recall", "f1", "accuracy")]).first()) == [1.0, 1.0, 1.0, 1.0]
    long = {(r.label, r.prediction): r.n for r in metrics.confusion_long(wide, ["batch_no"]).collect()}
    assert long == {(0, 0): 0, (0, 4): 0, (4, 0): 0, (4, 4): 3}
    c = metrics.class_metrics(wide)
    assert wide.select(c["precision"], c["recall"], c["f1"]).first() == (None, None, None)


def test_cumulative(spark):
    preds = _preds(spark, {(0, 0): 1}, 1).unionByName(_preds(spark, {(4, 4): 2, (0, 4): 1}, 3))
    wide = metrics.confusion_wide(preds, ["batch_no"]).withColumn("one", F.lit(1))
    run = {r.batch_no: (r.n_0_0, r.n_4_4, r.n_0_4, r.n) for r in metrics.cumulative(wide, ["one"], "batch_no").collect()}
    assert run == {1: (1, 0, 0, 1), 3: (1, 2, 1, 4)}


def test_row_index_is_gapless_and_ordered(spark):
    rows = [(i % 13, f"k{i % 5}", i) for i in range(200)] + [(3, "k1", 7)] * 5
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    out = with_row_index(df, ["a", "b", "c"], partitions=4).orderBy("row_idx").collect()
    assert [r.row_idx for r in out] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b, r.c) for r in out] == sorted(rows)
    left = with_row_index(df.select("a", "b", "c"), ["a", "b", "c"]).select("row_idx", "a")
    right = with_row_index(df.select("a", "b", "c"), ["a", "b", "c"]).select("row_idx", "c")
    zipped = zip_by_position(left, right)
    assert zipped.count() == len(rows) and zipped.columns == ["row_idx", "a", "c"]


def test_row_index_computes_its_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(k):
        computed.add(1)
        return k

    rows = spark.range(500).select(F.udf(count, "bigint")("id").alias("k"))
    assert sorted(r.row_idx for r in with_row_index(rows, ["k"], partitions=3).collect()) == list(range(1, 501))
    assert computed.value == 500

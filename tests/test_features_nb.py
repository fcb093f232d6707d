"""Feature vectors and naive Bayes."""

import math

import pytest
from pyspark.sql import functions as F

from sentistream.operators import features as FE
from sentistream.operators import naive_bayes as NB
from sentistream.operators.scoring import score
from sentistream.streaming.jobs import update_naive_bayes
from sentistream.streaming.store import ModelStore
from tests.helpers import feats_df


def _records(spark, texts):
    df = spark.createDataFrame([(i, 4 if i % 2 else 0, t) for i, t in enumerate(texts)], "k bigint, label bigint, text string")
    return FE.with_record_id(df)


def test_featurize_golden_and_laws(spark):
    recs = _records(spark, ["good good bad", "", "a b c", "english english", "Loving loving LOVE"])
    feats = {r.k: [(f.idx, round(f.value, 6)) for f in r.features] for r in FE.featurize(recs, ["k", "label"]).collect()}
    assert feats[0] == [(98369, 0.894427), (697347, 0.447214)]
    assert feats[1] == [] and feats[2] == [] and feats[3] == []
    assert feats[4] == [(672777, 1.0)]
    assert len(feats) == 5


def test_featurize_independent_of_partitioning(spark):
    texts = ["the cat sat on the mat", "dogs are running", "cannot stop loving it", "x", "happy happy days"] * 7
    a = _records(spark, texts)
    b = FE.with_record_id(a.drop("_rid").repartition(7))
    fa = sorted((r.k, tuple(r.features)) for r in FE.featurize(a, ["k", "label"]).collect())
    fb = sorted((r.k, tuple(r.features)) for r in FE.featurize(b, ["k", "label"]).collect())
    assert fa == fb
    for _, vec in fa:
        assert not vec or abs(sum(v.value ** 2 for v in vec) - 1) < 1e-12


def test_large_vocabularies_give_the_same_vectors(spark):
    texts = ["the cat sat on the mat the end", "", "!", "running dogs bark at the mailman", "the " * 40, "cat dog cat cow cat dog"]
    records, small = _records(spark, texts), FE.FeatureSpec(broadcast_vocab_rows=3)
    whole, split = FE.featurize(records, ["k"]), FE.featurize(records, ["k"], small)
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") for df in (whole, split)]
    assert joins == [1, 3]  # frequent words by broadcast, the others by a shuffle
    found = {r.k: r.features for r in split.collect()}
    assert found == {r.k: r.features for r in whole.collect()} and len(found) == len(texts)
    stems = {r.k: r.stem for r in FE.stems_by_record(records, ["k"], small).collect()}
    assert stems[0] == "the cat sat on the mat the end" and stems[1] == "" and stems[3] == "run dog bark at the mailman"


def test_terms_keep_order_and_repeats(spark):
    stems = spark.createDataFrame([("Good a good english x1 ok",), ("",), (None,)], "stem string")
    terms = FE.extract_terms(F.col("stem"))
    rows = stems.select(terms.alias("terms"), FE.remove_stop_terms(terms).alias("kept")).collect()
    assert rows[0].terms == ["good", "good", "english", "x1", "ok"] and rows[0].kept == ["good", "good", "x1", "ok"]
    assert rows[1].terms == rows[1].kept == [] and rows[2].terms is None


def test_bucket_counts_count_every_repeat(spark):
    tokens = FE.record_tokens(_records(spark, ["good bad good good", "word " * 3000, "", "good bad day"]), ["k"])
    counts = {r.k: [c.n for c in r.counts] for r in FE.bucket_counts(tokens, FE.vocabulary(tokens), ["k"]).collect()}
    assert sorted(counts[0]) == [1, 3] and counts[1] == [3000] and counts[2] == [] and counts[3] == [1, 1, 1]


ROWS = [(1, 1, 4, {0: 1.0}), (2, 1, 0, {1: 1.0}), (3, 1, 4, {0: 0.6, 2: 0.8}), (4, 1, 0, {0: 0.6, 1: 0.8})]


def test_nb_sums_and_scores(spark):
    feats = feats_df(spark, ROWS)
    model = NB.train(feats)
    got = {(r.label, r.idx): round(r.total, 9) for r in model.collect()}
    assert got == {(0, -1): 2, (4, -1): 2, (0, 0): 0.6, (0, 1): 1.8, (4, 0): 1.6, (4, 2): 0.8}
    scorer = NB.scorer(model, n_features=4)
    preds = score(feats, ["batch_no"], nb=scorer)
    assert sorted((r._rid, r.prediction) for r in preds.collect()) == [(1, 4), (2, 0), (3, 4), (4, 0)]
    # row 1 scores, from the formula
    s0 = math.log(0.5) + math.log((0.6 + 0.1) / (2.4 + 0.4))
    s4 = math.log(0.5) + math.log((1.6 + 0.1) / (2.4 + 0.4))
    assert (round(s0, 6), round(s4, 6)) == (-2.079442, -1.192138)
    zero = feats_df(spark, [(9, 1, 0, {})])
    assert score(zero, [], nb=scorer).first().prediction == 0


def test_nb_is_additive(spark):
    feats = feats_df(spark, ROWS)
    whole = {(r.label, r.idx): round(r.total, 9) for r in NB.train(feats).collect()}
    parts = NB.merge(NB.nb_sums(feats.where("_rid <= 2")), NB.nb_sums(feats.where("_rid > 2")))
    assert {(r.label, r.idx): round(r.total, 9) for r in parts.collect()} == whole


def test_nb_empty_class(spark):
    feats = feats_df(spark, [(1, 1, 4, {0: 1.0})])
    model = NB.train(feats)
    assert {(r.label, r.idx): r.total for r in model.where("idx = -1").collect()} == {(0, -1): 0.0, (4, -1): 1.0}
    preds = score(feats_df(spark, [(5, 1, 0, {1: 1.0})]), [], nb=NB.scorer(model, n_features=4))
    assert preds.first().prediction == 4


def test_indicative_terms_brute_force(spark):
    rows = [(1, 1, 4, {0: 1.0}), (2, 1, 4, {0: 0.6, 2: 0.8}), (3, 1, 0, {1: 1.0}), (4, 1, 0, {1: 0.6, 2: 0.8}),
            (5, 1, 4, {3: 1.0})]
    model = NB.train(feats_df(spark, rows))
    vocab = spark.createDataFrame([("happi", 0, 9), ("sad", 1, 7), ("the", 2, 30), ("rare", 3, 1), ("glad", 0, 2)],
                                  "stem string, idx int, n bigint")
    got = {(r.label, r.rank): (r.stem, round(r.log_ratio, 9)) for r in
           NB.indicative_terms(model, vocab, k=2, min_count=5, n_features=4).collect()}
    sums = {4: {0: 1.6, 2: 0.8, 3: 1.0}, 0: {1: 1.6, 2: 0.8}}
    den = {c: sum(v.values()) + 0.1 * 4 for c, v in sums.items()}
    lp = {c: {i: math.log((sums[c].get(i, 0.0) + 0.1) / den[c]) for i in range(4)} for c in sums}
    expect = {}
    for c, o in ((4, 0), (0, 4)):
        ranked = sorted(((lp[c][i] - lp[o][i], name) for i, name in ((0, "happi"), (1, "sad"), (2, "the"))),
                        key=lambda t: (-t[0], t[1]))
        for r, (v, name) in enumerate(ranked[:2], 1):
            expect[(c, r)] = (name, round(v, 9))
    assert got == expect


def test_saving_naive_bayes_computes_the_records_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def batch(k):
        computed.add(1)
        return k % 3

    records = spark.range(60).select(F.col("id").alias(FE.RID), F.udf(batch, "bigint")("id").alias("batch_no"), F.lit(4).cast("bigint").alias("label"),
                                     F.array(F.struct(F.lit(7).alias("idx"), F.lit(1.0).alias("value"))).alias("features"))
    store = ModelStore(spark, str(tmp_path))
    update_naive_bayes(store, records)
    assert {(r.label, r.idx): r.total for r in store.load_nb().collect()} == {(0, -1): 0.0, (4, -1): 60.0, (4, 7): 60.0}
    assert computed.value == 60

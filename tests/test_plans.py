"""Plan shape: text work stays in the JVM and scoring broadcasts the model."""

from sentistream.operators import naive_bayes
from sentistream.operators.features import bucket_counts, featurize, record_tokens, vocabulary, with_record_id
from sentistream.operators.scoring import score
from sentistream.operators.envelopes import valid_records
from sentistream.plans.frontend import LINE_KEEP
from tests.helpers import envelope, lines_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_front_end_has_no_python(spark):
    # made-up lines for the test
    lines = lines_df(spark, [(1, 1, envelope({"0": (4, "good day"), "1": (0, "bad day")}))])
    feats = featurize(with_record_id(valid_records(lines)), LINE_KEEP)
    plan = _plan(feats)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "BroadcastHashJoin" in plan
    assert "from_json" not in plan and plan.count("Exchange hashpartitioning") == 1  # lines are decoded before, records regrouped once


def test_buckets_are_regrouped_without_their_places(spark):
    # a made-up text for the test
    tokens = record_tokens(with_record_id(spark.createDataFrame([("good day",)], "text string")), [])
    plan = _plan(bucket_counts(tokens, vocabulary(tokens), []))
    assert "collect_list(_value" in plan


def test_scoring_broadcasts_the_model(spark):
    lines = lines_df(spark, [(1, 1, envelope({"0": (4, "good day"), "1": (0, "bad day")}))])
    feats = featurize(with_record_id(valid_records(lines)), LINE_KEEP)
    model = naive_bayes.train(feats)
    plan = _plan(score(feats, LINE_KEEP, nb=naive_bayes.scorer(model)))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

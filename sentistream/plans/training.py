"""Train and evaluate the classifiers over captured line tables and the corpus.

A table's batches are its ``batch_no`` values (for the corpus, posting days);
the non-empty ones are numbered ``seq`` 1, 2, ... in order.  Numbering works
on a table with one row per batch, broadcast back to the records, so no
window ever spans the records themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.operators import linear, metrics, naive_bayes
from sentistream.operators.features import RID
from sentistream.operators.scoring import score
from sentistream.plans.frontend import CORPUS_KEEP, LINE_KEEP, corpus_features, line_features
from sentistream.session import cut_lineage

LINE_ORDER = ["received_at", "line_id", "piece_no", "rec_key"]
CORPUS_ORDER = ["posted_at", "tweet_id"]
MODEL_NAMES = ("nb",) + linear.MODELS


def number_batches(feats: DataFrame, batch_col: str = "batch_no", first_seq: int = 1) -> DataFrame:
    """Add ``seq``: the rank of the record's batch among the batches present.

    ``feats`` is read twice, so give it records that are written, not some that would be computed again.
    """
    batches = feats.select(batch_col).distinct()
    w = Window.orderBy(batch_col)
    seqs = cut_lineage(batches.select(batch_col, (F.row_number().over(w) + first_seq - 1).cast("bigint").alias("seq")))
    return feats.join(F.broadcast(seqs), batch_col)


@dataclass
class Trained:
    """Models trained over a table: naive Bayes state, linear fold, and counts."""

    nb: DataFrame
    fold: linear.LinearFold
    batches: int
    records: int

    def weights(self) -> DataFrame:
        return self.fold.weights


def train_table(feats: DataFrame, order: list[str], batch_col: str = "batch_no",
                spec: linear.LinearSpec = linear.LinearSpec()) -> Trained:
    """Train all four classifiers on the same featurized batches."""
    feats = number_batches(cut_lineage(feats), batch_col)
    nb = cut_lineage(naive_bayes.train(feats))
    fold = linear.fold(feats, order, spec)
    counts = feats.agg(F.countDistinct("seq").alias("b"), F.count(F.lit(1)).alias("r")).first()
    return Trained(nb, fold, int(counts["b"]), int(counts["r"]))


def train_lines(spark: SparkSession, train_path: str) -> Trained:
    return train_table(line_features(spark, train_path), LINE_ORDER)


def test_predictions(spark: SparkSession, trained: Trained, test_path: str,
                     models: tuple[str, ...] = MODEL_NAMES) -> DataFrame:
    """Predictions of the chosen models for every valid record of a test table."""
    feats = cut_lineage(line_features(spark, test_path))
    nb = naive_bayes.scorer(trained.nb) if "nb" in models else None
    lin_models = tuple(m for m in models if m != "nb")
    weights = trained.weights() if lin_models else None
    return score(feats, LINE_KEEP, nb=nb, linear=weights, linear_models=lin_models or linear.MODELS)


def batch_confusion(predictions: DataFrame) -> DataFrame:
    """Wide confusion counts per model and test batch."""
    return metrics.confusion_wide(predictions, ["model", "batch_no"])


def batch_report(wide: DataFrame) -> DataFrame:
    m = metrics.macro_metrics(wide)
    return wide.select("model", "batch_no", "n", *[m[k].alias(k) for k in ("precision", "recall", "f1", "accuracy")])


def final_report(wide: DataFrame, group: list[str]) -> DataFrame:
    totals = wide.groupBy(*group).agg(*[F.sum(c).alias(c) for c in wide.columns if c.startswith("n_")],
                                      F.sum("n").alias("n"))
    m = metrics.class_metrics(totals)
    return totals.select(*group, "n", *[m[k].alias(k) for k in ("precision", "recall", "f1", "accuracy")])


def corpus_days(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Feature vectors of the corpus with their posting ``day`` in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86400).cast("int"))
    return corpus_features(spark, corpus_path).withColumn("day", day)


def corpus_trained(spark: SparkSession, corpus_path: str, holdout: bool) -> tuple[Trained, DataFrame | None]:
    """Train on the corpus with posting days as batches; optionally hold rows out."""
    from sentistream.plans.holdout import split

    feats = corpus_days(spark, corpus_path)
    held = None
    if holdout:
        feats = cut_lineage(feats)
        feats, held = split(feats)
    return train_table(feats, CORPUS_ORDER, batch_col="day"), held


def model_rows(nb: DataFrame, weights: DataFrame) -> DataFrame:
    """Naive Bayes and linear models together as ``model, label, idx, value`` rows."""
    sums = nb.select(F.lit("nb").alias("model"), "label", "idx", F.col("total").alias("value"))
    return sums.unionByName(weights.select("model", F.lit(None).cast("bigint").alias("label"), "idx", F.col("weight").alias("value")))


def holdout_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    trained, held = corpus_trained(spark, corpus_path, holdout=True)
    preds = score(held, CORPUS_KEEP, nb=naive_bayes.scorer(trained.nb), linear=trained.weights())
    wide = metrics.confusion_wide(preds, ["model"])
    m = metrics.macro_metrics(wide)
    return wide.select("model", "n", *[m[k].alias(k) for k in ("precision", "recall", "f1", "accuracy")])


__all__ = ["RID", "number_batches", "train_table", "train_lines", "test_predictions"]

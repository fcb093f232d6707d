"""Confusion counts and the metrics derived from them.

Counts are taken once per (model, batch) as four conditional counts, which
keeps one row per group through the shuffle; the long form (one row per
cell) is produced afterwards by unpivoting, never by joining against a grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream import CLASSES

LO, HI = CLASSES
CELLS = [(a, p) for a in CLASSES for p in CLASSES]


def _cell(a: int, p: int) -> str:
    return f"n_{a}_{p}"


def confusion_wide(predictions: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the four cells ``n_<label>_<prediction>`` and ``n``.  Labels outside
    the classes are ignored."""
    cells = [F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(_cell(a, p)) for a, p in CELLS]
    return (predictions.where(F.col("label").isin(*CLASSES))
            .groupBy(*group).agg(*cells).withColumn("n", sum(F.col(_cell(a, p)) for a, p in CELLS)))


def confusion_long(wide: DataFrame, group: list[str]) -> DataFrame:
    """Unpivot the four cells to rows ``label, prediction, n`` (zeros included)."""
    cells = F.array(*[F.struct(F.lit(a).cast("bigint").alias("label"), F.lit(p).cast("bigint").alias("prediction"),
                               F.col(_cell(a, p)).cast("bigint").alias("n")) for a, p in CELLS])
    return wide.select(*group, F.explode(cells).alias("c")).select(*group, "c.label", "c.prediction", "c.n")


def cumulative(wide: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Running sums of the cells over ``order`` within ``partition``.

    The input has one row per batch (already aggregated), so the window holds
    one row per batch, whatever the data size.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.sum(_cell(a, p)).over(w).alias(_cell(a, p)) for a, p in CELLS]
    return wide.select(*partition, order, *cols, F.sum("n").over(w).alias("n"))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def macro_metrics(wide: DataFrame) -> dict:
    """Macro precision, recall and F1 and accuracy columns over the classes present
    (predicted or true) in the row; an undefined per-class ratio counts as 0."""
    tp = {c: F.col(_cell(c, c)) for c in CLASSES}
    pred = {c: sum(F.col(_cell(a, c)) for a in CLASSES) for c in CLASSES}
    act = {c: sum(F.col(_cell(c, p)) for p in CLASSES) for c in CLASSES}
    present = {c: F.when(pred[c] + act[c] > 0, 1).otherwise(0) for c in CLASSES}
    n_present = sum(present[c] for c in CLASSES)

    def mean(per_class):
        total = sum(F.when(present[c] == 1, F.coalesce(per_class[c], F.lit(0.0))).otherwise(0.0) for c in CLASSES)
        return _ratio(total, n_present)

    precision = mean({c: _ratio(tp[c], pred[c]) for c in CLASSES})
    recall = mean({c: _ratio(tp[c], act[c]) for c in CLASSES})
    f1 = mean({c: _ratio(2 * tp[c], pred[c] + act[c]) for c in CLASSES})
    accuracy = _ratio(tp[LO] + tp[HI], F.col("n"))
    return {"precision": precision, "recall": recall, "f1": f1, "accuracy": accuracy}


def class_metrics(wide: DataFrame, positive: int = LO, swap_precision_recall: bool = False) -> dict:
    """Precision, recall and F1 of one class and overall accuracy; undefined ratios are null.

    ``swap_precision_recall`` reproduces a report that printed the two names
    the other way round.
    """
    other = HI if positive == LO else LO
    tp = F.col(_cell(positive, positive))
    pred = tp + F.col(_cell(other, positive))
    act = tp + F.col(_cell(positive, other))
    precision, recall = _ratio(tp, pred), _ratio(tp, act)
    if swap_precision_recall:
        precision, recall = recall, precision
    f1 = _ratio(2 * precision * recall, precision + recall)
    accuracy = _ratio(F.col(_cell(LO, LO)) + F.col(_cell(HI, HI)), F.col("n"))
    return {"precision": precision, "recall": recall, "f1": f1, "accuracy": accuracy}

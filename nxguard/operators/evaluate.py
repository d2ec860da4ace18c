"""Classification quality: confusion counts, error rates and weighted metrics.

Attack (label 1.0) is the positive class. All figures come from one
aggregate over the prediction rows, so the rows are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cells(label: Column, pred: Column) -> list[Column]:
    return [
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (pred == 0.0)).alias("fn"),
    ]


def confusion_matrix(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``tp``, ``tn``, ``fp``, ``fn``; rows without a label count nowhere."""
    return pred.agg(*_cells(F.col(label_col), F.col(prediction_col)))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def with_error_rates(cells: DataFrame) -> DataFrame:
    """Add ``fnr = fn/(fn+tp)`` and ``fpr = fp/(fp+tn)``; NULL when a class is absent."""
    return cells.withColumns(
        {
            "fnr": _rate(F.col("fn"), F.col("fn") + F.col("tp")),
            "fpr": _rate(F.col("fp"), F.col("fp") + F.col("tn")),
        }
    )


def error_rates(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``fnr`` and ``fpr``."""
    return with_error_rates(confusion_matrix(pred, label_col, prediction_col)).select("fnr", "fpr")


def classification_metrics(
    pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """One row: ``accuracy``, ``weighted_precision`` and ``weighted_recall``.

    Over rows with a label. For each class present among the labels,
    precision is its correct predictions over its predictions (0 when it is
    never predicted) and recall is over its labels; both are weighted by the
    class's share of labels.
    """
    label, p = F.col(label_col), F.col(prediction_col)
    labelled = pred.where(label.isNotNull())
    a = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == p).alias("hit"),
        *[
            agg
            for v in (0.0, 1.0)
            for agg in (
                F.count_if(label == v).alias(f"l{int(v)}"),
                F.count_if(p == v).alias(f"p{int(v)}"),
                F.count_if((label == v) & (p == v)).alias(f"h{int(v)}"),
            )
        ],
    )
    n = F.col("n").cast("double")
    prec = F.lit(0.0)
    rec = F.lit(0.0)
    for v in ("0", "1"):
        lv, pv, hv = F.col(f"l{v}"), F.col(f"p{v}"), F.col(f"h{v}")
        share = lv / n
        prec = prec + F.when(lv > 0, share * F.when(pv > 0, hv / pv).otherwise(0.0)).otherwise(0.0)
        rec = rec + F.when(lv > 0, share * (hv / lv)).otherwise(0.0)
    return a.select(
        F.when(F.col("n") > 0, F.col("hit") / n).alias("accuracy"),
        F.when(F.col("n") > 0, prec).alias("weighted_precision"),
        F.when(F.col("n") > 0, rec).alias("weighted_recall"),
    )


def misclassified(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the label; NULL labels drop out."""
    return pred.where(F.col(label_col) != F.col(prediction_col))


# Alarm thresholds of the curve, in percent.
THRESHOLDS = range(0, 101, 5)


def threshold_curve(scored: DataFrame, label_col: str = "label", score_col: str = "p") -> DataFrame:
    """``percent``, the confusion counts and both error rates at each alarm threshold.

    A row is taken for an attack if its score is above ``percent`` / 100. Rows
    are counted once, by the number of thresholds that they exceed; all
    points of the curve are sums over those few counts.
    """
    above = sum((F.col(score_col) > t / 100).cast("int") for t in THRESHOLDS)
    histogram = scored.groupBy(above.alias("_above")).agg(
        F.count_if(F.col(label_col) == 1.0).alias("_attacks"), F.count_if(F.col(label_col) == 0.0).alias("_others")
    )

    def total(count: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count))), F.lit(0))

    points = []
    for i, percent in enumerate(THRESHOLDS):
        alarm = F.col("_above") > i
        cells = {"tp": ("_attacks", alarm), "fn": ("_attacks", ~alarm), "fp": ("_others", alarm), "tn": ("_others", ~alarm)}
        points.append(F.struct(F.lit(percent).alias("percent"), *[total(*of).alias(c) for c, of in cells.items()]))
    return with_error_rates(histogram.agg(F.array(*points).alias("_points")).select(F.inline("_points")))

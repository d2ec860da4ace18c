"""Row caps for previews and bounded runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def take_rows(df: DataFrame, n: int, order_by: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order, so a preview is repeatable.

    Spark plans this as a per-task top-``n`` merged in one task, which suits
    previews; for large caps use :func:`nxguard.operators.ranking.sorted_index`.
    """
    return df.orderBy(*order_by).limit(n)

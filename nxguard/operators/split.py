"""Repeatable train/test split keyed by row id.

A row's side depends only on the seed and its id: the first 32 bits of
``md5("<seed>:<id>")`` as a fraction of 2^32 are compared with the train
share. Equal ids land on the same side, in any run and partitioning, and
the rule is easy to restate in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(seed: int, key: Column) -> Column:
    """A uniform value in [0, 1) from the seed and a key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def add_split_side(df: DataFrame, train: float = 0.7, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Add ``side``: ``train`` or ``test``."""
    return df.withColumn(
        "side", F.when(unit_hash(seed, F.col(id_col)) < train, F.lit("train")).otherwise(F.lit("test"))
    )


def split_train_test(
    df: DataFrame, train: float = 0.7, seed: int = 42, id_col: str = "id", method: str = "hash"
) -> tuple[DataFrame, DataFrame]:
    """``(train_rows, test_rows)``.

    ``method="hash"`` uses the seeded id rule. ``method="random"`` uses
    Spark's ``randomSplit``, which draws per row and depends on how the
    rows are partitioned, so it is repeatable only for a fixed layout.
    """
    if method == "random":
        train_rows, test_rows = df.randomSplit([train, 1.0 - train], seed)
        return train_rows, test_rows
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    sided = add_split_side(df, train, seed, id_col)
    return (
        sided.where(F.col("side") == "train").drop("side"),
        sided.where(F.col("side") == "test").drop("side"),
    )

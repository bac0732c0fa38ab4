"""Top-k selections that never put one whole group into a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows in the given order. Spark plans sort-and-limit as one
    top-k per task followed by a merge of k rows from each."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    tie_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """First k rows of each group in the given order, numbered 1..k.

    The rows of a group are first split by a hash of ``tie_col`` (a column
    unique within the group) into ``salt_buckets`` slices; each slice keeps
    its own top k, and only those candidates meet in the final ranking. So a
    group that holds most of the rows is ranked by many tasks, and the last
    window sees at most ``salt_buckets * k`` rows per group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tie = F.col(tie_col) if tie_col else F.xxhash64(*df.columns)
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(tie), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    candidates = (
        salted.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )

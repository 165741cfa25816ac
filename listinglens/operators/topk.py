"""Top-k rows per group without sorting a whole group in one task.

A plain window ranks each group inside one task, so one hot group (a busy day
with millions of keywords) becomes one huge sort. Here rows are first ranked
within (group, spread bucket) sub-groups, each keeping its own top k; every
member of the group's top k survives its bucket's cut because the order is
total. The final window then sees at most ``spread * k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_on: Sequence[str],
    spread: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (which must break all ties)."""
    bucket = F.pmod(F.xxhash64(*spread_on), F.lit(spread))
    w1 = Window.partitionBy(*group, bucket).orderBy(*order)
    pre = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        pre.withColumn(rank_col, F.row_number().over(w2).cast("int"))
        .where(F.col(rank_col) <= k)
    )

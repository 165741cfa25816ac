"""Looking up what was valid, or how much had happened, at an instant.

Lookups over a key's whole life order each hour of it by itself and carry one small row from
hour to hour, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(points: DataFrame, marks: DataFrame, key: Sequence[str], at: str, value: str) -> DataFrame:
    """``points`` with the ``value`` of the same key's last mark at or before their instant.

    A mark's value is never null; points without such a mark get null. Instants and keys are
    not null, and a key has one mark an instant at most."""
    others = [c for c in points.columns if c not in (*key, at)]
    hour = F.date_trunc("hour", at).alias("_hour")
    asks = points.select(*key, at, hour, F.struct(F.lit(1).alias("_"), *others).alias("_row"))
    both = asks.unionByName(marks.select(*key, at, hour, F.col(value).alias("_value")), allowMissingColumns=True)
    order = Window.partitionBy(*key, "_hour").orderBy(at, F.col("_row").isNotNull())
    life = Window.partitionBy(*key).orderBy("_hour")
    hours = both.groupBy(*key, "_hour").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(at))).alias("_last"))
    hours = hours.select(*key, "_hour", F.last("_last", True).over(life.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    found = both.withColumn("_value", F.last("_value", True).over(order)).where(F.col("_row").isNotNull())
    return found.join(hours, [*key, "_hour"]).select(
        *key, at, *[F.col("_row")[c].alias(c) for c in others], F.coalesce("_value", "_carried").alias(value)
    )


def counts_from(counts: DataFrame, marks: DataFrame, key: Sequence[str], at: str, n: str) -> DataFrame:
    """``marks`` with ``n``: how much of it their key had in ``counts`` at or after their instant.

    ``counts`` has (key, at, n), and no value of these is null. A key's rows are ordered together, so
    a day should be part of it."""
    both = counts.select(*key, at, n).unionByName(marks.withColumn("_mark", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy(*key).orderBy(F.desc(at), F.col("_mark").isNotNull())
    through = F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn(n, F.coalesce(through, F.lit(0))).where("_mark").drop("_mark")


def timeline(counts: DataFrame, key: Sequence[str], at: str, n: str) -> DataFrame:
    """(key, at, n, place, through, previous, following, first): each instant's place on its key's
    time line, from 1; how much of ``n`` there was up to it and with it; and the instants beside it.

    ``counts`` has one row for each key and instant, no null among them."""
    rows = counts.select(*key, at, n, F.date_trunc("hour", at).alias("_hour"))
    order = Window.partitionBy(*key, "_hour").orderBy(at)
    life = Window.partitionBy(*key).orderBy("_hour")
    earlier = life.rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*key, "_hour").agg(
        F.count(F.lit(1)).alias("_points"), F.sum(n).alias("_size"), F.min(at).alias("_from"), F.max(at).alias("_to")
    ).select(
        *key, "_hour", F.coalesce(F.sum("_points").over(earlier), F.lit(0)).alias("_places"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_sizes"), F.lag("_to").over(life).alias("_before"),
        F.lead("_from").over(life).alias("_after"), F.min("_from").over(Window.partitionBy(*key)).alias("first"),
    )
    here = rows.select(
        "*", F.row_number().over(order).alias("_place"), F.lag(at).over(order).alias("_lag"), F.lead(at).over(order).alias("_lead"),
        F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"),
    )
    return here.join(hours, [*key, "_hour"]).select(
        *key, at, n, (F.col("_places") + F.col("_place")).alias("place"), (F.col("_sizes") + F.col("_sum")).alias("through"),
        F.coalesce("_lag", "_before").alias("previous"), F.coalesce("_lead", "_after").alias("following"), "first",
    )

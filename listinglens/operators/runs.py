"""Runs of equal values along a key's time line.

A busy key may hold a large share of all rows, so its time line is cut into days. Each day
is ordered by itself; what one day hands to the next is one small row, and only those rows
are ordered over the key's whole life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs(points: DataFrame, key: str, day: str, at: str, value: str, weight: str) -> DataFrame:
    """(key, value, before, from_time, to_time, total): one row for each longest run of equal values.

    ``points`` has one row for each key and instant, no null among them, with the instant's
    ``day``. ``value`` is a struct; null fields are equal. ``to_time`` is the first instant of
    the key's next run, null for its last, ``before`` the value of the run before, null for the
    first, and ``total`` adds up the run's weights. ``points`` are read once; only the rows that begin a run within their day are stored."""
    rows = points.select(
        F.col(key), F.col(day).alias("_day"), F.col(at).alias("_at"), F.col(value).alias("_value"), F.col(weight).alias("_weight")
    )
    within = Window.partitionBy(key, "_day").orderBy("_at")
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag("_value").over(within)
    mark = F.struct("_at", "_sum")
    starts = (
        rows.withColumn("_before", before)
        .withColumn("_sum", F.sum("_weight").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_weight"))
        .withColumn("_end", F.last("_value").over(whole)).withColumn("_size", F.sum("_weight").over(whole))
        .where(~F.col("_before").eqNullSafe(F.col("_value")))
        .select(key, "_day", "_at", "_value", "_before", "_sum", F.when(F.col("_before").isNull(), F.col("_end")).alias("_end"),
                "_size", F.lead(mark).over(within).alias("_next"))
        .checkpoint()
    )

    life = Window.partitionBy(key).orderBy("_day")
    after = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    moved = lambda m: F.when(m.isNotNull(), F.struct(m["_at"].alias("_at"), (m["_sum"] + F.col("_earlier")).alias("_sum")))
    days = (
        starts.where(F.col("_before").isNull())
        .withColumn("_carried", F.lag("_end").over(life))
        .withColumn("_earlier", F.coalesce(F.sum("_size").over(life.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_goes_on", F.col("_carried").eqNullSafe(F.col("_value")))
        .withColumn("_begins", moved(F.when(F.col("_goes_on"), F.col("_next")).otherwise(mark)))
        .select(key, "_day", "_carried", "_earlier", F.sum("_size").over(Window.partitionBy(key)).alias("_all"),
                F.last("_begins", True).over(after).alias("_later"))
    )
    following = F.coalesce(moved(F.col("_next")), "_later")
    before = F.coalesce("_before", "_carried")
    return starts.join(days, [key, "_day"]).where(~before.eqNullSafe(F.col("_value"))).select(
        key, F.col("_value").alias(value), before.alias("before"), F.col("_at").alias("from_time"), following["_at"].alias("to_time"),
        (F.coalesce(following["_sum"], F.col("_all")) - F.col("_earlier") - F.col("_sum")).alias("total"),
    )

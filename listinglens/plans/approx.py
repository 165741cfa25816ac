"""Estimated counts for dashboards: distinct shops and bodies, per-second load
quantiles and the most shown shops, each in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.extract import element_shop_id
from listinglens.functions.timefmt import bucket, local_day
from listinglens.operators import elements
from listinglens.sources.tables import Tables


def _release_items(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("env") == config.RELEASE).select(
        local_day(F.col("log_date")).alias("local_day"), "resultshops"
    )
    return elements.exploded(rows, "local_day").select(
        "local_day", element_shop_id(F.col("element")).alias("shop_id")
    ).where(F.col("shop_id").isNotNull())


def approx_distinct_shops_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shops shown per local day."""
    return _release_items(log).groupBy("local_day").agg(
        F.approx_count_distinct("shop_id", rsd).cast("double").alias("shops")
    )


def run_approx_distinct_shops_daily(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_shops_daily(Tables.at(spark, source).spread_log)


def approx_distinct_requests(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct request bodies per partition day and type."""
    rows = log.where((F.col("env") == config.RELEASE) & F.col("request").isNotNull())
    return rows.groupBy("log_dt", "logtype").agg(
        F.approx_count_distinct("request", rsd).cast("double").alias("bodies")
    )


def run_approx_distinct_requests(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_requests(Tables.at(spark, source).spread_log)


def approx_second_load_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-second counts per partition day
    (a quantile summary with rank error at most n / accuracy)."""
    per_second = (
        log.where((F.col("env") == config.RELEASE) & F.col("log_date").isNotNull())
        .groupBy("log_dt", bucket(F.col("log_date"), "second").alias("s"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    q = per_second.groupBy("log_dt").agg(
        F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "log_dt", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def run_approx_second_load_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx_second_load_quantiles(Tables.at(spark, source).spread_log)


def approx_top_shops(log: DataFrame, top: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``top`` most shown shops per local day, from Spark's frequent-items sketch with
    at most ``tracked`` shops in memory per task and day. Ties go by the smaller id."""
    sketch = F.call_function("approx_top_k", F.col("shop_id"), F.lit(2 * top), F.lit(tracked))
    found = _release_items(log).groupBy("local_day").agg(sketch.alias("found"))
    ordered = F.array_sort(F.transform("found", lambda x: F.struct((-x["count"]).alias("far"), x["item"].alias("shop_id"))))
    return found.select("local_day", F.posexplode(F.slice(ordered, 1, top)).alias("at", "shop")).select(
        "local_day", (F.col("at") + 1).cast("int").alias("rank"), "shop.shop_id", (-F.col("shop.far")).alias("est")
    )


def run_approx_top_shops(spark: SparkSession, source: str) -> DataFrame:
    return approx_top_shops(Tables.at(spark, source).spread_log)

"""What a ranking change would do: the test server's lists beside production's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.timefmt import local_time
from listinglens.operators import elements
from listinglens.operators.asof import latest
from listinglens.plans.cache import row_digest
from listinglens.sources.tables import Tables


def compare_test_server(log: DataFrame) -> DataFrame:
    """(request_time, servicetype, logtype, request, compared_time, in_both, only_test,
    only_production, moved): every test request beside production's latest answer to the same
    request (equal service, type and body) up to that time.

    ``moved`` counts the shops in both whose first position differs. Several answers of one
    instant count together. Times are local; without an answer they and all counts are null. A
    retried write counts once. Bodies travel as digests, and production's lists as the shops'
    first positions."""
    known = log.where(F.col("log_date").isNotNull() & F.col("request").isNotNull() & F.col("resultshops").isNotNull())
    known = known.withColumn("key", F.md5(F.to_json(F.struct("servicetype", "logtype", "request")).cast("binary")))
    tests = (
        known.where(F.col("env") == "TEST").withColumn("_row", row_digest(log)).dropDuplicates(["_row"])
        .select("key", F.col("log_date").alias("at"), "servicetype", "logtype", "request",
                elements.shop_ids(F.col("resultshops")).alias("_ids"))
        .checkpoint()
    )
    released = known.where(F.col("env") == config.RELEASE).withColumnRenamed("log_date", "compared")
    answered = released.select("key", F.col("compared").alias("at"), "compared").distinct()
    found = latest(tests.select("key", "at").distinct(), answered, ["key"], "at", "compared").checkpoint()

    used = found.where(F.col("compared").isNotNull()).select("key", "compared").distinct()
    lists = released.select("key", "compared", elements.shop_ids(F.col("resultshops")).alias("_ids")).join(used, ["key", "compared"], "left_semi")
    places = (
        elements.shop_hits(lists, "key", "compared", ids=F.col("_ids"))
        .groupBy("key", "compared", "shop_id").agg(F.min("best").alias("best"))
        .groupBy("key", "compared").agg(F.map_from_entries(F.collect_list(F.struct("shop_id", "best"))).alias("_places"))
    )
    none = F.from_json(F.lit("{}"), "map<string,int>")
    rows = tests.join(found, ["key", "at"], "left").join(places, ["key", "compared"], "left").select(
        "*", F.coalesce("_places", none).alias("_found"),
        F.array_distinct(F.filter("_ids", lambda x: x.isNotNull())).alias("_shops"),
    ).withColumn("_both", F.filter("_shops", lambda x: F.map_contains_key(F.col("_found"), x)))
    moved = F.filter("_both", lambda x: F.array_position(F.col("_ids"), x) != F.col("_found")[x])
    both = F.size("_both")
    counts = {"in_both": both, "only_test": F.size("_shops") - both, "only_production": F.size("_found") - both, "moved": F.size(moved)}
    return rows.select(
        local_time(F.col("at")).alias("request_time"), "servicetype", "logtype", "request",
        local_time(F.col("compared")).alias("compared_time"),
        *[F.when(F.col("compared").isNotNull(), n.cast("bigint")).alias(name) for name, n in counts.items()],
    )


def run_compare_test_server(spark: SparkSession, source: str) -> DataFrame:
    return compare_test_server(Tables.at(spark, source).spread_log)

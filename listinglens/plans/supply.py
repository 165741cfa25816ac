"""Where demand and shops don't meet, and why a shop was in no list.

Requests are counted per district and category before they meet the shops, so neither side is
multiplied by the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.extract import page_from, parse_request
from listinglens.functions.timefmt import local_day
from listinglens.operators import dimensions, elements
from listinglens.sources.tables import Tables


def _listings(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Production listing requests with their district and category as far as they have one."""
    body = parse_request(F.col("request"), (config.SMALL_REGION_KEY, config.CATEGORY_KEY, "page"))
    districts = dimensions.region_hierarchy(codes).select("small_cd", "middle_cd")
    rows = log.where((F.col("env") == config.RELEASE) & (F.col("logtype") == config.MAIN_LISTING_LOGTYPE)).select(
        "log_date", "resultshops", (F.coalesce(F.size("resultshops"), F.lit(0)) > 0).alias("found"),
        body[config.SMALL_REGION_KEY].alias("small_cd"), body[config.CATEGORY_KEY].alias("category_id"), body["page"].alias("page"),
    )
    return rows.join(dimensions.broadcast_dim(districts, codes), "small_cd", "left")


def demand_supply_gap(log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """(middle_cd, category_id, requests, unserved, shops, requests_per_shop) for every district
    and active category with a listing request or a listable shop. ``unserved`` requests asked for
    the first page and got nothing."""
    cell = ["middle_cd", "category_id"]
    categories = dimensions.broadcast_dim(dimensions.active_categories(codes).select("category_id"), codes)
    first_page = page_from(F.col("page")) == 0
    demand = _listings(log, codes).where(F.col("middle_cd").isNotNull()).join(categories, "category_id", "left_semi").groupBy(*cell).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(first_page & ~F.col("found"), 1)).alias("unserved")
    )
    districts = dimensions.broadcast_dim(dimensions.region_hierarchy(codes).select("middle_cd").distinct(), codes)
    supply = dimensions.active_shops(shops, codes).withColumnRenamed("rgn2_cd", "middle_cd").join(
        districts, "middle_cd", "left_semi"
    ).groupBy(*cell).agg(F.count(F.lit(1)).alias("shops"))
    both = demand.join(supply, cell, "full").fillna(0, ["requests", "unserved", "shops"])
    return both.select(
        *cell, "requests", "unserved", "shops", F.try_divide(F.col("requests"), F.col("shops")).alias("requests_per_shop")
    )


def shop_absence_reasons(log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """(shop_no, local_day, reason, candidates, with_results) for every shop and every day with
    listings on which no list held it. ``reason`` is the first that applies: the shop is inactive or
    blocked, its category or region isn't listed, nobody asked for them, nobody got a result, or the
    shop was left out."""
    rows = _listings(log, codes).where(F.col("log_date").isNotNull()).withColumn("local_day", local_day(F.col("log_date")))
    cells = rows.groupBy("local_day", F.col("middle_cd").alias("rgn2_cd"), F.col("category_id").alias("ct_cd")).agg(
        F.count(F.lit(1)).alias("candidates"), F.count(F.when(F.col("found"), 1)).alias("with_results")
    ).checkpoint()
    shown = rows.select("local_day", F.explode(F.array_distinct(elements.shop_ids(F.col("resultshops")))).alias("shop_no")).distinct()
    categories = dimensions.active_categories(codes).select(F.col("category_id").alias("ct_cd"), F.lit(True).alias("_category"))
    districts = dimensions.region_hierarchy(codes).select(F.col("middle_cd").alias("rgn2_cd"), F.lit(True).alias("_region")).distinct()
    known = shops.select("shop_no", "use_yn", "block_yn", "rgn2_cd", "ct_cd")
    for dim, column in ((categories, "ct_cd"), (districts, "rgn2_cd")):
        known = known.join(dimensions.broadcast_dim(dim, codes), column, "left")
    # Days are few and follow the log's age, not its size; each shop gets them as one list.
    days = cells.agg(F.array_sort(F.collect_set("local_day")).alias("days"))
    absent = (
        known.join(F.broadcast(days)).select("*", F.explode("days").alias("local_day")).drop("days")
        .join(shown, ["shop_no", "local_day"], "left_anti")
        .join(cells, ["local_day", "rgn2_cd", "ct_cd"], "left").fillna(0, ["candidates", "with_results"])
    )
    reason = (
        F.when(~F.col("use_yn").eqNullSafe("Y"), "inactive").when(~F.col("block_yn").eqNullSafe("N"), "blocked")
        .when(F.col("_category").isNull(), "category").when(F.col("_region").isNull(), "region")
        .when(F.col("candidates") == 0, "no_requests").when(F.col("with_results") == 0, "no_results").otherwise("left_out")
    )
    return absent.select("shop_no", "local_day", reason.alias("reason"), "candidates", "with_results")


def run_demand_supply_gap(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return demand_supply_gap(t.spread_log, t.shops, t.codes)


def run_shop_absence_reasons(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return shop_absence_reasons(t.spread_log, t.shops, t.codes)

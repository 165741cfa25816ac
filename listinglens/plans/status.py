"""A shop's status over time, and how it was listed in each status.

The shop table only knows today's flags. Every result element tells the shop's state at its
request, so the log holds each shop's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens import config
from listinglens.functions.extract import parse_request
from listinglens.functions.timefmt import local_day, local_time
from listinglens.operators import dimensions, elements
from listinglens.operators.asof import counts_from, latest
from listinglens.operators.runs import runs
from listinglens.sources import schemas
from listinglens.sources.tables import Tables

_FIELDS = {
    "blocked": "blocked", "shop_opened": "shopOpened", "use_baropay": "useBaropay",
    "ads_in_service": "shopAdsInService", "temporary_close_date": "temporaryCloseDate", "close_date": "closeDate",
}


def status_of(element: Column) -> Column:
    """The element's status and shop number as text, under their JSON names. The struct is read as
    a whole, as fields taken one by one would each parse the element again."""
    return F.from_json(element, StructType([schemas.RESULT_ELEMENT[field] for field in (*_FIELDS.values(), "shopNumber")]))


def shop_status_history(log: DataFrame) -> DataFrame:
    """(shop_id, valid_from, valid_to, blocked .. close_date, appearances, before): one row for every
    stretch of time in which a shop's elements in production lists tell the same status.

    Times are local; ``valid_to`` is when the next status begins, null for the last, and ``before``
    holds the fields of the status before, null for the first. Where a shop comes several times at
    one instant, its largest element counts."""
    rows = log.where((F.col("env") == config.RELEASE) & F.col("log_date").isNotNull())
    # Elements are read inside the list: on rows of their own, the test for a number would parse each again.
    read = F.transform("resultshops", lambda e: F.struct(e.alias("element"), status_of(e).alias("status")))
    shown = rows.select("log_date", F.date_trunc("day", "log_date").alias("day"), F.inline(read)).select(
        F.col("status.shopNumber").alias("shop_id"), "day", "log_date", F.struct("element", "status").alias("shown")
    ).where(F.col("shop_id").isNotNull())
    # A shop's day lies together from here on, so elements are shuffled and ordered once.
    points = shown.repartition("shop_id", "day").groupBy("shop_id", "day", "log_date").agg(
        F.max("shown")["status"].alias("status"), F.count(F.lit(1)).alias("appearances")
    )
    return runs(points, "shop_id", "day", "log_date", "status", "appearances").select(
        "shop_id", local_time(F.col("from_time")).alias("valid_from"), local_time(F.col("to_time")).alias("valid_to"),
        *[F.col("status")[field].alias(name) for name, field in _FIELDS.items()], F.col("total").alias("appearances"),
        F.when(F.col("before").isNotNull(), F.struct(*[F.col("before")[field].alias(name) for name, field in _FIELDS.items()])).alias("before"),
    )


def district_listings(log: DataFrame, codes: DataFrame) -> DataFrame:
    """(at, local_day, middle_cd, category_id, ids) of the production listing requests that have
    an instant, a known district and a category; ``ids`` are the distinct shops of the list."""
    body = parse_request(F.col("request"), (config.SMALL_REGION_KEY, config.CATEGORY_KEY))
    hierarchy = dimensions.region_hierarchy(codes, strict=True).select(F.col("small_cd").alias("small"), "middle_cd")
    return (
        log.where((F.col("env") == config.RELEASE) & (F.col("logtype") == config.MAIN_LISTING_LOGTYPE) & F.col("log_date").isNotNull())
        .select(local_time(F.col("log_date")).alias("at"), local_day(F.col("log_date")).alias("local_day"),
                body.getField(config.SMALL_REGION_KEY).alias("small"), body.getField(config.CATEGORY_KEY).alias("category_id"),
                F.array_distinct(elements.shop_ids(F.col("resultshops"))).alias("ids"))
        .join(dimensions.broadcast_dim(hierarchy, codes), "small").where(F.col("category_id").isNotNull())
        .select("at", "local_day", "middle_cd", "category_id", "ids")
    )


def exposure_at_status(log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """(shop_no, local_day, status, candidates, shown, rate): listing requests that could have
    shown a shop, by what the shop was at the time: open, closed, blocked or unknown.

    Every day of a shop begins with all requests of its district and category in the status it had
    at midnight. Each change moves those still to come to the next status, so shops and requests are
    never paired."""
    cell = ["middle_cd", "category_id"]
    listings = district_listings(log, codes).checkpoint()
    placed = shops.select("shop_no", F.col("rgn2_cd").alias("middle_cd"), F.col("ct_cd").alias("category_id")).dropna()
    state = lambda of: F.when(F.col(f"{of}blocked") == "true", "blocked").when(F.col(f"{of}shop_opened") == "false", "closed").otherwise("open")
    # Most changes are of other fields and leave a shop as open as it was.
    changed = F.col("before").isNull() | (state("") != state("before."))
    marks = shop_status_history(log).where(changed).select(
        F.col("shop_id").alias("shop_no"), F.date_format("valid_from", "yyyy-MM-dd").alias("local_day"),
        F.col("valid_from").alias("at"), state("").alias("status"),
    ).join(placed, "shop_no").checkpoint()

    per_day = listings.groupBy(*cell, "local_day").agg(F.count(F.lit(1)).alias("n"))
    midnight = F.col("local_day").cast("timestamp_ntz").alias("at")
    mornings = placed.join(per_day, cell).select("shop_no", "local_day", midnight, "n")
    evenings = marks.groupBy("shop_no", "local_day").agg(F.max_by("status", "at").alias("status"), F.max("at").alias("at"))
    mornings = latest(mornings, evenings, ["shop_no"], "at", "status").withColumn("status", F.coalesce("status", F.lit("unknown")))
    changes = counts_from(listings.withColumn("n", F.lit(1).cast("bigint")), marks, [*cell, "local_day"], "at", "n").where("n > 0")
    hits = listings.select("at", "local_day", *cell, F.explode("ids").alias("shop_no")).join(placed, ["shop_no", *cell])

    columns = ["shop_no", "local_day", "at"]
    events = (
        mornings.select(*columns, "status", "n", F.lit(0).alias("kind"))
        .unionByName(changes.select(*columns, "status", "n", F.lit(1).alias("kind")))
        .unionByName(hits.select(*columns, F.lit(None).cast("string").alias("status"), F.lit(0).cast("bigint").alias("n"), F.lit(2).alias("kind")))
    )
    order = Window.partitionBy("shop_no", "local_day").orderBy("at", "kind")
    now = F.last("status", True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    before = F.last("status", True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    gains = F.struct(F.col("now").alias("status"), F.col("n").alias("candidates"), (F.col("kind") == 2).cast("bigint").alias("shown"))
    losses = F.struct(F.col("before").alias("status"), (-F.col("n")).alias("candidates"), F.lit(0).cast("bigint").alias("shown"))
    return (
        events.withColumn("now", now).withColumn("before", before)
        .select("shop_no", "local_day", F.inline(F.when(F.col("kind") == 1, F.array(gains, losses)).otherwise(F.array(gains))))
        .groupBy("shop_no", "local_day", "status").agg(F.sum("candidates").alias("candidates"), F.sum("shown").alias("shown"))
        .where("candidates > 0").withColumn("rate", F.col("shown") / F.col("candidates"))
    )


def run_shop_status_history(spark: SparkSession, source: str) -> DataFrame:
    return shop_status_history(Tables.at(spark, source).spread_log).drop("before")


def run_exposure_at_status(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return exposure_at_status(t.spread_log, t.shops, t.codes)

"""When a shop vanished from the lists that could have shown it, and when it came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.operators import dimensions
from listinglens.operators.asof import latest, timeline
from listinglens.plans.status import district_listings
from listinglens.sources.tables import Tables


def shop_absence_spells(log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """(shop_no, from_time, to_time, missed, last_shown, next_shown): one row for every longest
    stretch of listings of a listable shop's district and category that left it out.

    Requests at one instant go together. Times are local; ``missed`` counts the requests of the
    stretch. All requests of a district and category are numbered once by time. A stretch lies
    where the numbers of two showings that follow each other leave a gap, so only showings are
    handled by shop, and shops are never paired with the requests that missed them."""
    cell = ["middle_cd", "category_id"]
    key = ["shop_no", *cell]
    listings = district_listings(log, codes).checkpoint()
    line = timeline(listings.groupBy(*cell, "at").agg(F.count(F.lit(1)).alias("n")), cell, "at", "n").checkpoint()
    placed = dimensions.active_shops(shops, codes).select("shop_no", F.col("rgn2_cd").alias("middle_cd"), "category_id").distinct()
    shown = (
        listings.select(*cell, "at", F.explode("ids").alias("shop_no")).join(placed, key, "left_semi")
        .select(*key, "at").distinct().join(line, [*cell, "at"]).checkpoint()
    )

    # Every showing asks for the one before it, and the end of the time line for the last.
    before_it = F.col("at") - F.expr("INTERVAL '0.000001' SECOND")
    asks = shown.select(
        *key, before_it.alias("at"), F.col("at").alias("next_shown"), "place", (F.col("through") - F.col("n")).alias("before"),
        "previous", "first",
    )
    ends = line.where(F.col("following").isNull()).select(
        *cell, "at", F.lit(None).cast("timestamp_ntz").alias("next_shown"), (F.col("place") + 1).alias("place"),
        F.col("through").alias("before"), F.col("at").alias("previous"), "first",
    )
    asks = asks.unionByName(placed.join(ends, cell).select(asks.columns))
    marks = shown.select(*key, "at", F.struct(F.col("at").alias("shown_at"), "place", "through", "following").alias("last"))
    last = F.col("last")
    found = latest(asks, marks, key, "at", "last")
    return found.where(F.col("place") - F.coalesce(last["place"], F.lit(0)) > 1).select(
        "shop_no", F.coalesce(last["following"], "first").alias("from_time"), F.col("previous").alias("to_time"),
        (F.col("before") - F.coalesce(last["through"], F.lit(0))).alias("missed"),
        last["shown_at"].alias("last_shown"), "next_shown",
    )


def run_shop_absence_spells(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return shop_absence_spells(t.spread_log, t.shops, t.codes)

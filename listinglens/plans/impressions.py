"""Shop impressions: how often, where and with whom shops were shown.

Per-row work (which shops a list holds, where, how often) is done inside each
row with array functions, so the shuffles carry one row per (row, shop) at
most, and aggregation is partial on the map side before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.extract import element_shop_id, parse_element_id_and_ad, parse_request
from listinglens.functions.ids import id_less, id_sort_keys, numeric_id
from listinglens.functions.keywords import json_string_field, keyword
from listinglens.functions.timefmt import local_day, local_time
from listinglens.operators import dimensions, elements, graph
from listinglens.operators.topk import top_k
from listinglens.sources.tables import Tables


def production(log: DataFrame) -> DataFrame:
    return log.where(F.col("env") == config.RELEASE)


def production_listing(log: DataFrame) -> DataFrame:
    return log.where((F.col("env") == config.RELEASE) & F.col("logtype").rlike(config.LISTING_PATTERN))


# ---------------------------------------------------------------- per shop and day

def shop_daily_impressions(log: DataFrame) -> DataFrame:
    """Per local day and shop: impressions, requests, best and mean position."""
    hits = elements.shop_hits(
        production(log).select(local_day(F.col("log_date")).alias("local_day"), "resultshops"),
        "local_day",
    )
    return shop_day_summary(hits)


def shop_day_summary(hits: DataFrame) -> DataFrame:
    return hits.groupBy("local_day", "shop_id").agg(
        F.sum("hits").alias("impressions"),
        F.count_if(F.col("first")).alias("requests"),
        F.min("best").cast("int").alias("best_position"),
        (F.sum("pos_sum") / F.sum("hits")).alias("avg_position"),
    )


def run_shop_daily_impressions(spark: SparkSession, source: str) -> DataFrame:
    return shop_daily_impressions(Tables.at(spark, source).spread_log)


def shop_position_histogram(log: DataFrame) -> DataFrame:
    """Appearances per (shop, list position) in production listings."""
    items = elements.exploded(production_listing(log))
    ids = items.select(element_shop_id(F.col("element")).alias("shop_id"), "position").where(F.col("shop_id").isNotNull())
    return ids.groupBy("shop_id", "position").agg(F.count(F.lit(1)).alias("cnt"))


def run_shop_position_histogram(spark: SparkSession, source: str) -> DataFrame:
    return shop_position_histogram(Tables.at(spark, source).spread_log)


def ad_kind_mix(log: DataFrame) -> DataFrame:
    """Displayed JSON results per ad kind, per local day and type, with distinct shops."""
    items = elements.exploded(
        production(log).select(local_day(F.col("log_date")).alias("local_day"), "logtype", "resultshops"),
        "local_day", "logtype",
    ).where(F.col("element").isNotNull() & ~F.col("element").rlike(r"^[0-9]+$"))
    p = parse_element_id_and_ad(F.col("element"))
    rows = items.select(
        "local_day", "logtype",
        p.getField("shopAd").getField("adKind").alias("ad_kind"),
        p.getField("shopNumber").alias("shop"),
    )
    return rows.groupBy("local_day", "logtype", "ad_kind").agg(
        F.count(F.lit(1)).alias("elements"), F.count_distinct("shop").alias("shops")
    )


def run_ad_kind_mix(spark: SparkSession, source: str) -> DataFrame:
    return ad_kind_mix(Tables.at(spark, source).spread_log)


# ---------------------------------------------------------------- districts

def district_hits(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Listing impressions with the request's district and category (JSON keys).

    The small-region slice of the fixed code table is broadcast.
    """
    body = parse_request(F.col("request"), (config.SMALL_REGION_KEY, config.CATEGORY_KEY))
    rows = production_listing(log).select(
        local_day(F.col("log_date")).alias("local_day"),
        body.getField(config.SMALL_REGION_KEY).alias("small"),
        body.getField(config.CATEGORY_KEY).alias("category_id"),
        "resultshops",
    ).where(F.col("category_id").isNotNull())
    small = dimensions.code_group(codes, config.SMALL_REGION, active=False).select(
        F.col("det_cd").alias("small"), F.col("ref_2").alias("middle_cd")
    )
    keyed = rows.join(dimensions.broadcast_dim(small, codes), "small")
    return elements.shop_hits(keyed, "local_day", "middle_cd", "category_id")


def shop_share_of_voice(log: DataFrame, codes: DataFrame) -> DataFrame:
    hits = district_hits(log, codes)
    per = hits.groupBy("local_day", "middle_cd", "category_id", "shop_id").agg(
        F.sum("hits").alias("impressions")
    )
    # The group total rides along as a window over the already aggregated
    # (day, district, category) rows, which also keeps null keys as groups.
    total = F.sum("impressions").over(Window.partitionBy("local_day", "middle_cd", "category_id"))
    return per.select(
        "local_day", "middle_cd", "category_id", "shop_id", "impressions",
        (F.col("impressions") / total).alias("share"),
    )


def run_shop_share_of_voice(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return shop_share_of_voice(t.spread_log, t.codes)


def top_shops_by_district(log: DataFrame, codes: DataFrame, top: int = 10) -> DataFrame:
    per = district_hits(log, codes).groupBy("local_day", "middle_cd", "shop_id").agg(
        F.sum("hits").alias("impressions")
    )
    ranked = top_k(
        per, ["local_day", "middle_cd"],
        [F.col("impressions").desc(), *id_sort_keys(F.col("shop_id"))],
        top, spread_on=["shop_id"],
    )
    return ranked.select("local_day", "middle_cd", "rank", "shop_id", "impressions")


def run_top_shops_by_district(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    t = Tables.at(spark, source)
    return top_shops_by_district(t.spread_log, t.codes, top)


# ---------------------------------------------------------------- exposure rate of every shop

def exposure_rate_all_shops(log: DataFrame, shops: DataFrame, codes: DataFrame, by: str = "day") -> DataFrame:
    """Per listable shop and local day (``by='day'``) or local hour of day
    (``by='hour'``): candidate requests, how many showed it, the rate.

    Requests are counted per (time, district, category) cell and per
    (cell, shown shop) before meeting the shops, so a busy cell with many shops
    never multiplies requests by shops.
    """
    if by == "day":
        when_col = local_day(F.col("log_date")).alias("local_day")
    elif by == "hour":
        when_col = F.hour(local_time(F.col("log_date"))).cast("int").alias("local_hour")
    else:
        raise ValueError(f"by must be 'day' or 'hour', not {by!r}")
    time_key = "local_day" if by == "day" else "local_hour"
    body = parse_request(F.col("request"), (config.SMALL_REGION_KEY, config.CATEGORY_KEY))
    hier = dimensions.region_hierarchy(codes, strict=True).select(
        F.col("small_cd").alias("small"), "middle_cd"
    )
    reqs = (
        log.where((F.col("env") == config.RELEASE) & (F.col("logtype") == config.MAIN_LISTING_LOGTYPE))
        .select(
            when_col,
            body.getField(config.SMALL_REGION_KEY).alias("small"),
            body.getField(config.CATEGORY_KEY).alias("category_id"),
            "resultshops",
        )
        .join(dimensions.broadcast_dim(hier, codes), "small")
    )
    cell = [time_key, "middle_cd", "category_id"]
    # One pass over the requests: each row counts once under a null shop (its
    # cell's candidates) and once under every distinct shop its list shows.
    ids = F.array_distinct(F.filter(elements.json_shop_ids(F.col("resultshops")), lambda x: x.isNotNull()))
    marks = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(ids, F.array().cast("array<string>")))
    per_cell = (
        reqs.select(*cell, F.explode(marks).alias("shop_id"))
        .groupBy(*cell, "shop_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    candidates = per_cell.where(F.col("shop_id").isNull()).select(*cell, F.col("n").alias("candidates"))
    shown = per_cell.where(F.col("shop_id").isNotNull()).select(*cell, "shop_id", F.col("n").alias("shown"))
    listable = dimensions.active_shops(shops, codes).select(
        "shop_no", F.col("rgn2_cd").alias("middle_cd"), "category_id"
    )
    per_shop = listable.join(candidates, ["middle_cd", "category_id"])
    s = shown.select(
        F.col(time_key).alias("s_time"), F.col("middle_cd").alias("s_mid"),
        F.col("category_id").alias("s_cat"), F.col("shop_id").alias("s_shop"), "shown",
    )
    out = per_shop.join(
        s,
        per_shop[time_key].eqNullSafe(s["s_time"])
        & (per_shop["middle_cd"] == s["s_mid"])
        & (per_shop["category_id"] == s["s_cat"])
        & (per_shop["shop_no"] == s["s_shop"]),
        "left",
    )
    shown_cnt = F.coalesce(F.col("shown"), F.lit(0)).cast("long")
    # A shop has one district and category, so each (shop, time) meets one cell.
    return out.select("shop_no", time_key, "candidates", shown_cnt.alias("shown")).select(
        "shop_no", time_key, F.col("candidates").cast("long").alias("candidates"),
        F.col("shown").cast("long").alias("shown"),
        (F.col("shown") / F.col("candidates")).alias("rate"),
    )


def run_exposure_rate_all_shops(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return exposure_rate_all_shops(t.spread_log, t.shops, t.codes)


def run_shop_hourly_exposure_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per listable shop and local hour of day over the whole log: candidate
    listing requests, how many showed the shop, and the rate; shows the hours
    in which a shop drops out of its district's lists."""
    t = Tables.at(spark, source)
    return exposure_rate_all_shops(t.spread_log, t.shops, t.codes, by="hour")


# ---------------------------------------------------------------- co-exposure

def co_exposure_pairs(log: DataFrame, min_together: int = 10) -> DataFrame:
    """Unordered pairs of shops shown in the same production list, counted per row.

    Pairs come from each row's own distinct ids; lists are page-sized (a few
    dozen ids), so a row yields a bounded number of pairs, and the map-side
    partial count collapses hot pairs before the shuffle.
    """
    ids = F.array_distinct(F.filter(elements.shop_ids(F.col("resultshops")), lambda x: x.isNotNull()))
    # Sort each row's ids once in id order (numbers numerically, then text), so
    # every pair taken left to right is already (smaller, larger).
    keyed = F.array_sort(F.transform(ids, lambda x: _id_order(x)))
    rows = production(log).select(F.transform(keyed, lambda k: k["id"]).alias("ids")).where(F.size("ids") >= 2)
    # Many requests return the same list: count each distinct list first (a
    # partial aggregate, so even a list held by a third of all rows is one row
    # per task), then emit its pairs once, weighted by that count.
    lists = rows.groupBy("ids").agg(F.count(F.lit(1)).alias("w"))
    a = lists.select("ids", "w", F.posexplode("ids").alias("i", "shop_a"))
    ordered = a.select(
        "shop_a", "w",
        F.explode(F.slice(F.col("ids"), F.col("i") + 2, F.size("ids"))).alias("shop_b"),
    )
    pairs = ordered.groupBy("shop_a", "shop_b").agg(F.sum("w").alias("together")).where(
        F.col("together") >= min_together
    )
    # A number and a text compare as texts, which the lists' common order can't follow.
    a, b = F.col("shop_a"), F.col("shop_b")
    return pairs.select(
        F.when(id_less(a, b), a).otherwise(b).alias("shop_a"), F.when(id_less(a, b), b).otherwise(a).alias("shop_b"),
        "together",
    )


def run_co_exposure_pairs(spark: SparkSession, source: str, min_together: int = 10) -> DataFrame:
    return co_exposure_pairs(Tables.at(spark, source).spread_log, min_together)


def _id_order(col):
    num = numeric_id(col)
    return F.struct(num.isNull().alias("k0"), num.alias("k1"), col.alias("id"))


def competitor_groups(log: DataFrame, min_together: int = 50) -> DataFrame:
    """Connected components of the co-exposure graph; group_id is the smallest id."""
    edges = co_exposure_pairs(log, min_together)
    labels = graph.connected_components(edges, "shop_a", "shop_b", _id_order)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("shop_id"), F.col("label").getField("id").alias("group_id"), "group_size"
    )


def run_competitor_groups(spark: SparkSession, source: str, min_together: int = 50) -> DataFrame:
    return competitor_groups(Tables.at(spark, source).spread_log, min_together)


# ---------------------------------------------------------------- search keywords

def search_keywords_top(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most searched normalised keywords per partition day."""
    rows = log.where((F.col("env") == config.RELEASE) & F.col("logtype").rlike(config.SEARCH_PATTERN))
    raw = rows.select("log_dt", json_string_field(F.col("request"), "$.keyword").alias("raw")).where(
        F.col("raw").isNotNull()
    )
    # Each spelling is counted first and normalised once a day, not once a request.
    spellings = raw.groupBy("log_dt", "raw").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        spellings.select("log_dt", keyword(F.col("raw")).alias("keyword"), "n")
        .where(F.col("keyword").isNotNull())
        .groupBy("log_dt", "keyword")
        .agg(F.sum("n").alias("cnt"))
    )
    ranked = top_k(counts, ["log_dt"], [F.col("cnt").desc(), F.col("keyword").asc()], top, ["keyword"])
    return ranked.select("log_dt", "rank", "keyword", "cnt")


def run_search_keywords_top(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    return search_keywords_top(Tables.at(spark, source).spread_log, top)

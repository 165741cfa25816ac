"""The investigations of missing shops for all support tickets at once.

Four kinds of ticket ask why a shop was not seen: requests that listed others in its
district ('not_shown') or among franchises ('franchise_not_shown'), every place where it
did appear ('detail'), and the oldest logs, whose lists hold bare shop numbers ('legacy').
Support staff may type part of a shop number or a regular expression, so a ticket can
select many shops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from listinglens import config
from listinglens.functions.extract import json_shop_number, parse_element, parse_request, regex_id, regex_page
from listinglens.functions.timefmt import local_time
from listinglens.operators import dimensions, exposure
from listinglens.operators.elements import exploded
from listinglens.plans.tickets import (
    _opt, district_verdicts, franchise_verdicts, in_range, investigations, judge, mark_repeated, on_log_days, per_day,
)
from listinglens.session import output_dir
from listinglens.sources.sinks import read_replaced, write_replacing
from listinglens.sources.tables import Tables

KINDS = ("not_shown", "franchise_not_shown", "detail", "legacy")

MISS_SCHEMA = (
    "ticket_id bigint, report_kind string, request_time timestamp_ntz, shop_no string, shop_nm string, "
    "shown string, position bigint, category_id string, category_cd string, category_nm string, "
    "shop_category_id string, shop_category_nm string, request_category_id string, large_cd string, "
    "large_nm string, middle_nm string, small_cd string, small_nm string, franchise_no string, "
    "shop_regions map<string,string>, user_regions map<string,string>, page string, element string, "
    "ad_kind string, ads_in_service string, shop_score string, temporary_close_date string, "
    "close_date string, use_baropay string, blocked string, shop_opened string, resultshops array<string>"
)


def well_formed(pattern: Column) -> Column:
    """The pattern itself, or null if it is no regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)


def substrings(text: Column) -> Column:
    """The distinct substrings of a short, non-empty text."""
    size = F.length(text)
    from_each = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.transform(F.sequence(F.lit(1), size - i + 1), lambda n: text.substr(i, n)),
    )
    return F.array_distinct(F.flatten(from_each))


def matching(tickets: DataFrame, pattern: str, shops: DataFrame, column: str) -> DataFrame:
    """Tickets with the shops in whose ``column`` their ``pattern`` is found.

    Letters and digits are looked up among the column's substrings by an equality join.
    Only true expressions, which are rare, have to be tried on every shop."""
    plain = F.col(pattern).rlike("^[0-9A-Za-z]+$")
    parts = shops.where(F.length(column) > 0).select("*", F.explode(substrings(F.col(column))).alias("_part"))
    looked_up = tickets.where(plain).join(parts, F.col(pattern) == F.col("_part")).drop("_part")
    tried = shops.join(exposure.checked_broadcast(tickets.where(~plain)), F.rlike(column, F.col(pattern)))
    return looked_up.unionByName(tried)


def by_pattern(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Tickets with the shops that match their shop pattern and, if given, exactly their owner."""
    typed = tickets.withColumn("t_shop", well_formed(F.col("t_shop")))
    named = matching(typed.where(F.col("t_shop") != ""), "t_shop", shops, "shop_no")
    owned = typed.where(F.col("t_shop") == "").join(shops, F.col("t_owner") == F.col("shop_owner_no"))
    return named.unionByName(owned).where(_opt(F.col("shop_owner_no"), "t_owner"))


def not_shown_rows(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """non_exposure_district for every 'not_shown' ticket."""
    asked, log = on_log_days(investigations(tickets, "not_shown", config.MAIN_LISTING_LOGTYPE), log)
    pairs = by_pattern(asked, dimensions.active_shops(shops, codes))
    return district_verdicts(pairs, log, codes).where(F.col("_any_kept") == 1).select(
        "ticket_id", "request_time", "shop_no", "shop_nm", F.lit(config.NOT_SHOWN).alias("shown"), "category_id",
        "category_nm", "large_nm", "middle_nm", "small_cd", "small_nm", "page", F.col("_list").alias("resultshops"),
    )


def franchise_not_shown_rows(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """non_exposure_franchise for every 'franchise_not_shown' ticket."""
    asked, log = on_log_days(investigations(tickets, "franchise_not_shown", config.FRANCHISE_LISTING_LOGTYPE), log)
    return franchise_verdicts(asked, log, shops, codes).where(F.col("_any_kept") == 1).select(
        "ticket_id", "shop_nm", "shop_no", "franchise_no", "shop_regions", F.lit(config.NOT_SHOWN).alias("shown"),
        "request_time", "page", "user_regions", "resultshops",
    )


def detail_rows(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """impression_detail for every 'detail' ticket. An element is parsed in full only where
    its shop is one that a ticket asks for."""
    asked, log = on_log_days(investigations(tickets, "detail", config.MAIN_LISTING_LOGTYPE), log)
    active = dimensions.active_shops(shops, codes).withColumnsRenamed(
        {"category_id": "shop_category_id", "category_nm": "shop_category_nm"}
    )
    pairs = per_day(by_pattern(asked, active).where(_opt(F.col("shop_category_id"), "t_cat")))
    body = parse_request(F.col("request"))
    reqs = log.select(
        "log_dt", "log_hour", "log_date", "env", "logtype", body.getField(config.SMALL_REGION_KEY).alias("small"),
        body.getField(config.CATEGORY_KEY).alias("request_category_id"),
        body.getField(config.PAGE_KEY).alias("page"), "resultshops",
    )
    regions = dimensions.broadcast_dim(
        dimensions.region_hierarchy(codes, strict=True).select("small_cd", "small_nm"), codes
    )
    keyed = reqs.join(regions, F.col("small") == F.col("small_cd"))
    items = exploded(keyed, *keyed.columns).withColumn("_sn", json_shop_number(F.col("element")))
    hits = items.join(
        pairs,
        (F.col("log_dt") == F.col("t_day")) & (F.col("env") == F.col("t_env")) & (F.col("logtype") == F.col("t_type"))
        & (F.col("_sn") == F.col("shop_no")),
    ).where(in_range() & _opt(F.col("request_category_id"), "t_cat") & _opt(F.col("small_cd"), "t_small_cd"))
    e = parse_element(F.col("element"))
    return hits.select(
        "ticket_id", F.col("position").cast("long").alias("position"), "shop_no", "shop_nm", "shop_category_id",
        "shop_category_nm", "request_category_id", local_time(F.col("log_date")).alias("request_time"),
        "small_cd", "small_nm", "page",
        e.getField("shopAd").getField("adKind").alias("ad_kind"),
        e.getField("shopAdsInService").alias("ads_in_service"),
        e.getField("shopScore").alias("shop_score"),
        e.getField("temporaryCloseDate").alias("temporary_close_date"),
        e.getField("closeDate").alias("close_date"),
        e.getField("useBaropay").alias("use_baropay"),
        e.getField("blocked").alias("blocked"),
        e.getField("shopOpened").alias("shop_opened"),
        F.when(F.col("t_show_all") == "Y", F.col("resultshops")).alias("resultshops"),
    )


def legacy_rows(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """exposure_legacy for every 'legacy' ticket; all its filters are patterns."""
    patterns = ("t_shop", "t_owner", "t_small_cd", "t_small_nm", "t_cat", "t_cat_nm")
    asked, log = on_log_days(investigations(tickets, "legacy"), log)
    asked = asked.withColumns({p: well_formed(F.col(p)) for p in patterns})
    sel = dimensions.listable_shops(shops).where(F.col("shop_nm").isNotNull()).select(
        "shop_no", "shop_nm", "shop_owner_no", "rgn3_cd", "rgn1_cd", "ct_cd"
    )
    named = matching(asked.where(F.col("t_shop") != ""), "t_shop", sel, "shop_no")
    owned = matching(asked.where(F.col("t_shop") == ""), "t_owner", sel, "shop_owner_no")
    pairs = per_day(named.unionByName(owned).where(F.rlike("shop_owner_no", F.col("t_owner"))).distinct())
    reqs = log.where(
        (F.col("env") == config.RELEASE) & F.col("logtype").isin(list(config.LEGACY_EXPOSURE_LOGTYPES))
        & (F.size("resultshops") > 0)
    ).select(
        "log_dt", "log_date", "logtype", regex_id(F.col("request"), config.SMALL_REGION_KEY).alias("small"),
        regex_id(F.col("request"), config.CATEGORY_KEY).alias("cat"), regex_page(F.col("request")).alias("page"),
        "resultshops", F.col("resultshops").alias("_ids"),
    )
    reqs = mark_repeated(reqs, ["log_date", "logtype", "small", "cat", "page"])
    regions = dimensions.broadcast_dim(dimensions.region_to_province(codes).distinct(), codes)
    cats = dimensions.broadcast_dim(
        dimensions.active_categories(codes).distinct().withColumnRenamed("category_id", "category_cd"), codes
    )
    met = reqs.join(regions, F.col("small") == F.col("small_cd")).join(cats, F.col("cat") == F.col("category_cd")).join(
        pairs,
        (F.col("log_dt") == F.col("t_day")) & (F.col("rgn3_cd") == F.col("small_cd"))
        & (F.col("rgn1_cd") == F.col("large_cd")) & (F.col("ct_cd") == F.col("category_cd")),
    ).where(
        in_range(hours=False)
        & F.rlike("small_cd", F.col("t_small_cd")) & F.rlike("small_nm", F.col("t_small_nm"))
        & F.rlike("category_cd", F.col("t_cat")) & F.rlike("category_nm", F.col("t_cat_nm"))
    )
    keys = ["ticket_id", "shop_nm", "shop_no", "large_nm", "large_cd", "small_nm", "small_cd", "category_nm",
            "category_cd", "logtype", "page"]
    judged = judge(met, keys, F.col("resultshops"))
    return judged.withColumnRenamed("_list", "resultshops").drop("element", "logtype")


def ticket_not_shown_batch(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows of all four reports under their own column names, each with its ticket;
    columns that a report lacks are null. Invalid tickets and other kinds give no rows."""
    reports = (not_shown_rows, franchise_not_shown_rows, detail_rows, legacy_rows)
    fields = _parse_datatype_string(MISS_SCHEMA).fields

    def aligned(kind, rows):
        rows = rows.withColumn("report_kind", F.lit(kind))
        return rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields
        ])

    parts = [aligned(kind, report(tickets, log, shops, codes)) for kind, report in zip(KINDS, reports)]
    return reduce(DataFrame.unionByName, parts)


def run_ticket_not_shown_batch(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Investigate the tickets of both ticket tables, store the rows per ticket (a rerun
    replaces a ticket's rows) and return them."""
    t = Tables.at(spark, source)
    path = output_dir(spark, source, "ticket_not_shown_batch", out_dir)
    tickets = t.tickets.unionByName(t.bulk_tickets)
    rows = ticket_not_shown_batch(tickets, t.spread_log, t.shops, t.codes)
    ids = reduce(DataFrame.union, [investigations(tickets, kind).select("ticket_id") for kind in KINDS])
    write_replacing(rows, path, ["ticket_id"], ids)
    stored = read_replaced(spark, path, rows.schema).join(ids, "ticket_id", "left_semi")
    return stored.select(*rows.columns)

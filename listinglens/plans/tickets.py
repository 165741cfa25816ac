"""Support tickets: validate the typed parameters, then run every valid
exposure investigation at once.

All tickets run in one distributed job instead of one job per ticket: each
(ticket, candidate shop) pair is expanded over the partition days of its range
and joined to the requests on (day, env, type, category, district), which are
equality keys; the instant bounds and the hour band then filter the pairs. Only
partitions of days that some ticket asks for are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from listinglens import config
from listinglens.functions.extract import parse_request
from listinglens.functions.timefmt import local_time
from listinglens.operators import dimensions, exposure
from listinglens.operators.elements import json_shop_ids
from listinglens.session import output_dir
from listinglens.sources.sinks import read_partitioned, read_replaced, write_replacing, write_table
from listinglens.sources.tables import Tables

_STRING_PARAMS = (
    "report_kind", "env", "range_start", "range_end", "logtype", "shop_owner_no", "shop_no",
    "region_small_cd", "region_small_nm", "category_id", "category_nm", "show_all",
)
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Ticket and shop pairs, a row per day, and hashes of repeated requests are broadcast up to these
# many rows (about 100 and 30 MB); beyond them the planner chooses the join.
PAIRS_MAX = 200_000
REPEATED_MAX = 1_000_000

VALIDATION_COLUMNS = ("ticket_id", "report_kind", "range_from", "range_to", "shop_no", "logtype", "valid", "reason")


def _parse_bound(text):
    return F.when(
        text.rlike(_TIME_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    )


def _blank_to_null(col):
    return F.when(col != "", col)


def cleaned_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with every string parameter trimmed (null as blank), parsed bounds
    and the first reason that makes a ticket invalid."""
    trimmed = tickets.select(
        "ticket_id", "opened_at",
        *[F.trim(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in _STRING_PARAMS],
    )
    rf, rt = _parse_bound(F.col("range_start")), _parse_bound(F.col("range_end"))
    with_bounds = trimmed.select("*", rf.alias("range_from"), rt.alias("range_to"))
    reason = (
        F.when(F.col("range_from").isNull(), F.lit("bad_start"))
        .when(F.col("range_to").isNull(), F.lit("bad_end"))
        .when(F.col("range_to") < F.col("range_from"), F.lit("reversed"))
        .when((F.col("shop_no") == "") & (F.col("shop_owner_no") == ""), F.lit("no_target"))
        .when(~F.col("env").isin(*config.ENVIRONMENTS), F.lit("bad_env"))
    )
    return with_bounds.select("*", reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def ticket_validation(tickets: DataFrame) -> DataFrame:
    c = cleaned_tickets(tickets)
    return c.select(
        "ticket_id", _blank_to_null(F.col("report_kind")).alias("report_kind"), "range_from", "range_to",
        _blank_to_null(F.col("shop_no")).alias("shop_no"), _blank_to_null(F.col("logtype")).alias("logtype"),
        "valid", "reason",
    )


VALIDATION_SCHEMA = StructType([
    StructField("ticket_id", LongType()), StructField("report_kind", StringType()),
    StructField("range_from", TimestampNTZType()), StructField("range_to", TimestampNTZType()),
    StructField("shop_no", StringType()), StructField("logtype", StringType()),
    StructField("valid", BooleanType()), StructField("reason", StringType()),
])


def run_ticket_validation(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Write valid tickets to a clean table and invalid ones, with their reason,
    to a quarantine table; return all tickets with their verdict."""
    base = output_dir(spark, source, "ticket_validation", out_dir)
    checked = ticket_validation(Tables.at(spark, source).tickets)
    write_table(checked.where(F.col("valid")), f"{base}/clean")
    write_table(checked.where(~F.col("valid")), f"{base}/quarantine")
    clean = read_partitioned(spark, f"{base}/clean", VALIDATION_SCHEMA)
    bad = read_partitioned(spark, f"{base}/quarantine", VALIDATION_SCHEMA)
    return clean.unionByName(bad).select(*VALIDATION_COLUMNS)


# ---------------------------------------------------------------- batch exposure

AUDIT_COLUMNS = ("ticket_id", "shop_no", "shop_nm", "shown", "position", "category_id", "small_cd",
                 "request_time", "page", "element")


def _opt(col, param):
    """Optional per-ticket equality: a blank ticket value switches the test off."""
    return (F.col(param) == "") | (col == F.col(param))


def investigations(tickets: DataFrame, kind: str, logtype: str = "") -> DataFrame:
    """The valid tickets of one kind, their parameters named ``t_...``; ``logtype`` stands
    in for a blank request type."""
    offset = F.expr(f"INTERVAL {config.LOCAL_OFFSET_HOURS} HOURS")
    return cleaned_tickets(tickets).where(F.col("valid") & (F.col("report_kind") == kind)).select(
        "ticket_id", F.col("env").alias("t_env"),
        F.when(F.col("logtype") == "", F.lit(logtype)).otherwise(F.col("logtype")).alias("t_type"),
        (F.col("range_from") - offset).alias("t_from_utc"), (F.col("range_to") - offset).alias("t_to_utc"),
        F.hour("range_from").alias("t_h0"), F.hour("range_to").alias("t_h1"),
        F.col("shop_owner_no").alias("t_owner"), F.col("shop_no").alias("t_shop"),
        F.col("region_small_cd").alias("t_small_cd"), F.col("region_small_nm").alias("t_small_nm"),
        F.col("category_id").alias("t_cat"), F.col("category_nm").alias("t_cat_nm"),
        F.col("show_all").alias("t_show_all"),
        F.date_format(F.to_date("range_from"), "yyyy-MM-dd").alias("t_first"),
        F.date_format(F.to_date("range_to"), "yyyy-MM-dd").alias("t_last"),
    )


def on_log_days(tickets: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tickets with the log's partition days in their range (``t_days``), and the log cut
    to the partitions that some ticket needs.

    Only days are collected. A mistyped year costs nothing, as days without a partition
    don't count."""
    days = [r[0] for r in log.select("log_dt").distinct().collect()]
    known = F.array(*map(F.lit, days)).cast("array<string>")
    dated = tickets.select("*", F.filter(known, lambda d: d.between(F.col("t_first"), F.col("t_last"))).alias("t_days"))
    wanted = [r[0] for r in dated.select(F.explode("t_days")).distinct().collect()]
    return dated, log.where(F.col("log_dt").isin(wanted))


def of_asked_types(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """The log's requests of a type that some ticket asks for, before their bodies are parsed."""
    return log.join(F.broadcast(pairs.select(F.col("t_type").alias("logtype")).distinct()), "logtype", "left_semi")


def per_day(pairs: DataFrame) -> DataFrame:
    """Ticket and shop pairs, one row per day, broadcast up to a checked size."""
    return exposure.checked_broadcast(pairs.select("*", F.explode("t_days").alias("t_day")).drop("t_days"), PAIRS_MAX)


def by_number_or_owner(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Each ticket with the shop it names, or with its owner's shops when it names none."""
    by_shop = tickets.where(F.col("t_shop") != "").join(shops, F.col("t_shop") == shops["shop_no"])
    by_owner = tickets.where(F.col("t_shop") == "").join(shops, F.col("t_owner") == shops["shop_owner_no"])
    return by_shop.unionByName(by_owner).where(_opt(F.col("shop_owner_no"), "t_owner"))


def in_range(hours: bool = True):
    """The request lies between the ticket's bounds and, with ``hours``, in its hour band."""
    cond = F.col("log_date").between(F.col("t_from_utc"), F.col("t_to_utc"))
    return cond & F.col("log_hour").between(F.col("t_h0"), F.col("t_h1")) if hours else cond


def mark_repeated(reqs: DataFrame, grain: list[str]) -> DataFrame:
    """``reqs`` with ``_again``: whether another request may agree with it on ``grain``.

    Few do, so only their hashes are kept. A chance hit merely sends a lone request the way of
    the repeated ones."""
    body = F.xxhash64(*grain).alias("_body")
    again = reqs.groupBy(body).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_body", F.lit(True).alias("_again"))
    known = exposure.checked_broadcast(again.checkpoint(), REPEATED_MAX)
    return reqs.withColumn("_body", body).join(known, "_body", "left").withColumn("_again", F.coalesce("_again", F.lit(False)))


def judge(met: DataFrame, keys: list[str], listed=None) -> DataFrame:
    """One row per ticket, shop and request, requests that agree on all ``keys`` being one.

    A request that agrees with no other is its own row, so that only the few repeated ones are
    gathered: tickets times requests never have to be sorted or shuffled. ``listed`` is the result
    list to return, by default the whole one where the ticket asks for it."""
    if listed is None:
        listed = F.when(F.col("t_show_all") == "Y", F.col("resultshops"))
    judged = met.select(
        *keys, "_again", local_time(F.col("log_date")).alias("request_time"), listed.alias("_list"),
        *exposure.verdict_columns(F.col("_ids"), F.col("resultshops"), F.col("shop_no")),
    )
    lone = judged.where(~F.col("_again")).select(*keys, "request_time", "_list", *exposure.lone_verdict())
    merged = judged.where("_again").groupBy(*keys, "request_time", "_list").agg(*exposure.verdict_aggregates())
    return lone.unionByName(merged)


def district_verdicts(pairs: DataFrame, log: DataFrame, codes: DataFrame, *grain: str) -> DataFrame:
    """Every ticket's shops judged on the requests of their district and category.
    ``grain`` adds request columns that keep rows apart."""
    body = parse_request(F.col("request"))
    reqs = of_asked_types(log, pairs).where(F.size("resultshops") > 0).select(
        "log_dt", "log_hour", "log_date", "env", "logtype",
        body.getField(config.SMALL_REGION_KEY).alias("small"),
        body.getField(config.CATEGORY_KEY).alias("cat"),
        body.getField(config.PAGE_KEY).alias("page"), "request", "resultshops",
    )
    reqs = mark_repeated(reqs, ["log_date", "env", "logtype", "small", "cat", "page"]).withColumn(
        "_ids", json_shop_ids(F.col("resultshops"))
    )
    regions = dimensions.broadcast_dim(dimensions.region_hierarchy(codes, strict=True).distinct(), codes)
    wanted = pairs.where(_opt(F.col("category_id"), "t_cat") & _opt(F.col("category_nm"), "t_cat_nm"))
    met = reqs.join(regions, reqs["small"] == regions["small_cd"]).join(
        per_day(wanted.distinct()),
        (F.col("log_dt") == F.col("t_day")) & (F.col("env") == F.col("t_env")) & (F.col("logtype") == F.col("t_type"))
        & (F.col("cat") == F.col("category_id")) & (F.col("middle_cd") == F.col("rgn2_cd")),
    ).where(in_range() & _opt(F.col("small_cd"), "t_small_cd") & _opt(F.col("small_nm"), "t_small_nm"))
    return judge(met, ["ticket_id", "shop_no", "shop_nm", "category_id", "category_nm", "large_cd", "large_nm",
                       "middle_cd", "middle_nm", "small_cd", "small_nm", "page", *grain])


def exposure_audit_batch(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """exposure_district rows for every valid 'shown' ticket, tagged with ticket_id."""
    asked, log = on_log_days(investigations(tickets, "shown"), log)
    pairs = by_number_or_owner(asked, dimensions.active_shops(shops, codes))
    return district_verdicts(pairs, log, codes, "request").select(*AUDIT_COLUMNS)


AUDIT_SCHEMA = StructType([
    StructField("shop_no", StringType()), StructField("shop_nm", StringType()),
    StructField("shown", StringType()), StructField("position", LongType()),
    StructField("category_id", StringType()), StructField("small_cd", StringType()),
    StructField("request_time", TimestampNTZType()), StructField("page", StringType()),
    StructField("element", StringType()), StructField("ticket_id", LongType()),
])


def run_exposure_audit_batch(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Store the rows per ticket (a rerun replaces those tickets) and return them."""
    t = Tables.at(spark, source)
    path = output_dir(spark, source, "exposure_audit_batch", out_dir)
    rows = exposure_audit_batch(t.tickets, t.spread_log, t.shops, t.codes)
    # Every audited ticket's partition is replaced, also when it now has no rows.
    ids = cleaned_tickets(t.tickets).where(F.col("valid") & (F.col("report_kind") == "shown")).select("ticket_id")
    write_replacing(rows, path, ["ticket_id"], ids)
    stored = read_replaced(spark, path, AUDIT_SCHEMA).join(ids, "ticket_id", "left_semi")
    return stored.select(*AUDIT_COLUMNS)


FRANCHISE_AUDIT_COLUMNS = ("ticket_id", "shop_nm", "shop_no", "franchise_no", "shop_category", "shop_regions",
                           "shown", "position", "request_time", "page", "user_regions", "element", "resultshops")


def franchise_verdicts(asked: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """Every ticket's shops judged on all franchise requests of its range and regions."""
    from listinglens.plans.exposure import shop_region_map, user_region_map

    sel = dimensions.listable_shops(shops).select(
        "shop_no", "shop_nm", "shop_owner_no", "rgn1_cd", "rgn2_cd", "rgn3_cd", F.col("ct_cd").alias("shop_category")
    )
    body = parse_request(F.col("request"))
    reqs = of_asked_types(log, asked).where(F.size("resultshops") > 0).select(
        "log_dt", "log_hour", "log_date", "env", "logtype",
        body.getField(config.SMALL_REGION_KEY).alias("small"),
        body.getField(config.FRANCHISE_KEY).alias("franchise_no"),
        body.getField(config.PAGE_KEY).alias("page"), "resultshops",
    )
    reqs = mark_repeated(reqs, ["log_date", "env", "logtype", "small", "franchise_no", "page"]).withColumn(
        "_ids", json_shop_ids(F.col("resultshops"))
    )
    regions = dimensions.broadcast_dim(dimensions.region_hierarchy(codes, strict=False).distinct(), codes)
    met = reqs.join(regions, reqs["small"] == regions["small_cd"]).join(
        per_day(by_number_or_owner(asked, sel).distinct()),
        (F.col("log_dt") == F.col("t_day")) & (F.col("env") == F.col("t_env")) & (F.col("logtype") == F.col("t_type")),
    ).where(in_range() & _opt(F.col("small_cd"), "t_small_cd") & _opt(F.col("small_nm"), "t_small_nm"))
    keys = ["ticket_id", "shop_nm", "shop_no", "franchise_no", "shop_category", "rgn1_cd", "rgn2_cd", "rgn3_cd",
            "large_cd", "large_nm", "middle_cd", "middle_nm", "small_cd", "small_nm", "page"]
    return judge(met, keys).select(
        "*", shop_region_map().alias("shop_regions"), user_region_map().alias("user_regions"),
        F.col("_list").alias("resultshops"),
    )


def franchise_audit_batch(tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """exposure_franchise rows for every valid 'franchise' ticket, tagged with ticket_id."""
    asked, log = on_log_days(investigations(tickets, "franchise"), log)
    return franchise_verdicts(asked, log, shops, codes).select(*FRANCHISE_AUDIT_COLUMNS)


def run_franchise_audit_batch(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return franchise_audit_batch(t.tickets, t.spread_log, t.shops, t.codes)


def ticket_exposure_summary(tickets: DataFrame, audit_rows: DataFrame) -> DataFrame:
    """One line per valid 'shown' ticket and shop; tickets without rows get a zero line."""
    shown = F.col("shown") == config.SHOWN
    agg = audit_rows.groupBy("ticket_id", "shop_no").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(shown).alias("shown_cnt"),
        F.min(F.when(shown, F.col("position"))).alias("best_position"),
        F.min(F.when(shown, F.col("request_time"))).alias("first_shown"),
        F.max(F.when(shown, F.col("request_time"))).alias("last_shown"),
    )
    ids = cleaned_tickets(tickets).where(F.col("valid") & (F.col("report_kind") == "shown")).select("ticket_id")
    out = ids.join(agg, "ticket_id", "left")
    return out.select(
        "ticket_id", "shop_no",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
        F.coalesce(F.col("shown_cnt"), F.lit(0)).cast("long").alias("shown_cnt"),
        "best_position", "first_shown", "last_shown",
    )


def run_ticket_exposure_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return ticket_exposure_summary(t.tickets, exposure_audit_batch(t.tickets, t.spread_log, t.shops, t.codes))

"""Stored daily reports: the traffic digest per local day, the peak digest per
UTC day, and the nightly run that refreshes every report for one day.

The digests derive all three sections from one per-second base aggregate
(minutes are re-bucketed from seconds, usage is summed from the same rows),
computed once and checkpointed. Results are written partitioned by day with dynamic
overwrite: a rerun replaces only its days, and a stopped or failed write
leaves no partly written day (files are staged until the job commits).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listinglens import config
from listinglens.functions.labels import relabel
from listinglens.functions.timefmt import as_day, bucket, parse_local, shift_day, thousands, ts_literal
from listinglens.operators import filters, peaks
from listinglens.plans import defaults, demand
from listinglens.session import output_dir
from listinglens.sources.sinks import read_partitioned, read_replaced, write_partitioned, write_replacing
from listinglens.sources.tables import Tables

DIGEST_SCHEMA = StructType([
    StructField("section", StringType()), StructField("title", StringType()),
    StructField("value", LongType()), StructField("line", StringType()),
    StructField("day", StringType()),
])
PEAK_DIGEST_SCHEMA = StructType([
    StructField("rps_titles", StringType()), StructField("rps_values", StringType()),
    StructField("rpm_titles", StringType()), StructField("rpm_values", StringType()),
    StructField("day", StringType()),
])


def _value_text(v):
    return F.coalesce(thousands(v), F.lit("n/a"))


def _asked(log: DataFrame, days: list[str] | None) -> DataFrame:
    """The days a digest replaces: those asked for, else the log's partition days."""
    if days is None:
        return log.select(F.col("log_dt").alias("day")).distinct()
    return log.sparkSession.createDataFrame([(d,) for d in days], "day string")


def daily_traffic_digest(log: DataFrame, days: list[str] | None = None) -> DataFrame:
    """(day, section, title, value, line) for every partition day of the log."""
    if days is not None:
        log = log.where(F.col("log_dt").isin(list(days)))
    all_days = log.select(F.col("log_dt").alias("day")).distinct()
    rows = filters.release(log).where(F.col("log_hour").between(0, 23))
    base = rows.groupBy(
        F.col("log_dt").alias("day"), bucket(F.col("log_date"), "second").alias("second"),
        "servicetype", "logtype",
    ).agg(F.count(F.lit(1)).alias("cnt")).checkpoint()

    usage = (
        base.where(F.col("logtype") != config.INQUIRY_LOGTYPE)
        .groupBy("day", relabel(F.col("logtype"), config.USAGE_LABELS).alias("title"))
        .agg(F.sum("cnt").alias("value"))
        .select(F.lit(config.USAGE_SECTION).alias("section"), "day", "title", "value")
    )

    def section(unit: str, name: str) -> DataFrame:
        b = F.col("second") if unit == "second" else bucket(F.col("second"), "minute")
        counts = (
            base.select(
                "day", b.alias("bucket"),
                peaks.service_name(F.col("servicetype")).alias("svc"),
                peaks.local_series(F.col("logtype")).alias("series"), "cnt",
            )
            .groupBy("day", "bucket", "svc", "series")
            .agg(F.sum("cnt").alias("cnt"))
        )
        p = peaks.with_empty_total(peaks.peaks(counts, ["day"]), all_days, ["day"])
        return p.select(F.lit(name).alias("section"), "day", "title", F.col("max_request_cnt").alias("value"))

    out = usage.unionByName(section("second", config.RPS_SECTION)).unionByName(
        section("minute", config.RPM_SECTION)
    )
    line = F.concat(
        F.lit(" - "), F.coalesce(F.col("title"), F.lit("None")), F.lit(": "), _value_text(F.col("value"))
    )
    return out.select("day", "section", "title", F.col("value").cast("long").alias("value"), line.alias("line"))


def run_daily_traffic_digest(spark: SparkSession, source: str, days: list[str] | None = None,
                             out_dir: str | None = None) -> DataFrame:
    path = output_dir(spark, source, "daily_traffic_digest", out_dir)
    days = days and [*map(as_day, days)]
    log = Tables.at(spark, source).log
    write_replacing(daily_traffic_digest(log, days), path, ["day"], _asked(log, days))
    stored = read_replaced(spark, path, DIGEST_SCHEMA)
    if days is not None:
        stored = stored.where(F.col("day").isin(list(days)))
    return stored.select("day", "section", "title", "value", "line")


def peak_traffic_digest(log: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Aligned newline-joined title and value lists of the UTC-day peaks, one row per day."""
    rel = filters.release(log).where(F.col("log_date").isNotNull())
    utc = F.to_date(F.col("log_date"))
    rel = rel.select("*", F.date_format(utc, "yyyy-MM-dd").alias("day"),
                     F.date_format(F.date_add(utc, 1), "yyyy-MM-dd").alias("_next"))
    if days is not None:
        nxt = [(dt.date.fromisoformat(d) + dt.timedelta(days=1)).isoformat() for d in days]
        rel = rel.where(F.col("log_dt").isin(list(days) + nxt) & F.col("day").isin(list(days)))
    all_days = rel.select("day").distinct()
    rows = rel.where((F.col("log_dt") == F.col("day")) | (F.col("log_dt") == F.col("_next")))

    def lists(unit: str, prefix: str) -> DataFrame:
        counts = peaks.bucket_counts(rows, unit, ["day"], peaks.utc_series)
        p = peaks.with_empty_total(peaks.peaks(counts, ["day"], peaks.utc_series_title), all_days, ["day"])
        entries = F.sort_array(F.collect_list(F.struct("title", "max_request_cnt")), asc=False)
        agg = p.groupBy("day").agg(entries.alias("_e"))
        return agg.select(
            "day",
            F.array_join(F.transform("_e", lambda e: F.coalesce(e["title"], F.lit("n/a"))), "\n").alias(f"{prefix}_titles"),
            F.array_join(F.transform("_e", lambda e: _value_text(e["max_request_cnt"])), "\n").alias(f"{prefix}_values"),
        )

    return lists("second", "rps").join(lists("minute", "rpm"), "day").select(
        "day", "rps_titles", "rps_values", "rpm_titles", "rpm_values"
    )


def run_peak_traffic_digest(spark: SparkSession, source: str, days: list[str] | None = None,
                            out_dir: str | None = None) -> DataFrame:
    path = output_dir(spark, source, "peak_traffic_digest", out_dir)
    days = days and [*map(as_day, days)]
    log = Tables.at(spark, source).log
    write_replacing(peak_traffic_digest(log, days), path, ["day"], _asked(log, days))
    stored = read_replaced(spark, path, PEAK_DIGEST_SCHEMA)
    if days is not None:
        stored = stored.where(F.col("day").isin(list(days)))
    return stored.select("day", "rps_titles", "rps_values", "rpm_titles", "rpm_values")


# ---------------------------------------------------------------- the running day

def today_so_far(log: DataFrame, now: str) -> DataFrame:
    """(section, title, today, yesterday, last_week, change): the daily digest of the day up to
    the local time ``now``, beside the same stretch of the day before and of a week before."""
    moment, columns = parse_local(now), {"today": 0, "yesterday": 1, "last_week": 7}
    stretch = F.lit(False)
    for back in columns.values():
        end = moment - dt.timedelta(days=back)
        before = F.col("log_date") < ts_literal(end - dt.timedelta(hours=config.LOCAL_OFFSET_HOURS))
        stretch = stretch | ((F.col("log_dt") == end.date().isoformat()) & before)
    digest = daily_traffic_digest(log.where(stretch))
    day = moment.date().isoformat()
    values = [F.max(F.when(F.col("day") == shift_day(day, -back), F.col("value"))).alias(name) for name, back in columns.items()]
    return digest.groupBy("section", "title").agg(*values).withColumn(
        "change", F.try_divide(F.col("today") - F.col("last_week"), F.col("last_week"))
    )


def run_today_so_far(spark: SparkSession, source: str, now: str = defaults.NOW) -> DataFrame:
    return today_so_far(Tables.at(spark, source).log, now)


# ---------------------------------------------------------------- nightly run

def nightly_reports(spark: SparkSession, source: str, day: str = defaults.DAY,
                    out_dir: str | None = None) -> DataFrame:
    """Refresh every daily report for ``day`` and return (report, day, row_count).

    Each report is its own job writing its own table partitioned by ``day``;
    a failure stops the run before later reports, and the failed report's day
    is left as it was.
    """
    t = Tables.at(spark, source)
    base = output_dir(spark, source, "nightly_reports", out_dir)
    day = as_day(day)
    utc_day = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    reports = {
        "daily_traffic_digest": daily_traffic_digest(t.log, [day]),
        "peak_traffic_digest": peak_traffic_digest(t.log, [utc_day]),
        "type_trend_main": demand.type_trend_main(t.log, day, defaults.LONG_LOOKBACK),
        "type_trend_courier": demand.type_trend_courier(t.log, day, defaults.LONG_LOOKBACK),
        "category_trend": demand.category_trend(t.log, t.codes, day, defaults.LONG_LOOKBACK),
        "district_trend": demand.district_trend(t.log, t.codes, day, defaults.LONG_LOOKBACK),
        "province_trend": demand.province_trend(t.log, t.codes, day, defaults.SHORT_LOOKBACK),
    }
    counts = []
    for name, df in reports.items():
        path = f"{base}/{name}"
        if "day" in df.columns:
            df = df.withColumnRenamed("day", "report_day")
        df = df.withColumn("day", F.lit(day))
        # The day is replaced even when the report has no rows for it now.
        write_replacing(df, path, ["day"], spark.range(1).select(F.lit(day).alias("day")))
        stored = read_replaced(spark, path, df.schema).where(F.col("day") == day)
        counts.append(stored.select(
            F.lit(name).alias("report"), F.lit(day).alias("day"), F.count(F.lit(1)).alias("row_count")
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_nightly_reports(spark: SparkSession, source: str, day: str = defaults.DAY,
                        out_dir: str | None = None) -> DataFrame:
    return nightly_reports(spark, source, day, out_dir)

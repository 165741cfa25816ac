"""Traffic reports: usage counts per label and the busiest second and minute.

All read production traffic (env RELEASE). Single-day reports prune to their
partitions first; the digests compute every day in one pass by carrying the
day as a grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from listinglens import config
from listinglens.functions.labels import relabel
from listinglens.functions.timefmt import bucket, local_time
from listinglens.operators import filters, peaks
from listinglens.operators.topk import top_k
from listinglens.plans import defaults
from listinglens.session import output_dir
from listinglens.sources.sinks import read_partitioned, write_partitioned
from listinglens.sources.tables import Tables


# ---------------------------------------------------------------- usage

def usage_counts(log: DataFrame, labels=config.USAGE_LABELS, keys=()) -> DataFrame:
    """Rows per usage label; types outside the mapping are their own label."""
    return (
        log.where(F.col("logtype") != config.INQUIRY_LOGTYPE)
        .select(*keys, relabel(F.col("logtype"), labels).alias("label"))
        .groupBy(*keys, "label")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def daily_usage(log: DataFrame, day: str) -> DataFrame:
    rows = filters.partition_day(filters.release(log), day, hours=True)
    return usage_counts(rows).orderBy(F.col("label").asc_nulls_last())


def daily_usage_basic(log: DataFrame, day: str) -> DataFrame:
    """The older count: no curation label and no hour bound."""
    rows = filters.partition_day(filters.release(log), day, hours=False)
    return usage_counts(rows, config.BASIC_USAGE_LABELS).orderBy(F.col("label").asc_nulls_last())


def run_daily_usage(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return daily_usage(Tables.at(spark, source).log, day)


def run_daily_usage_basic(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return daily_usage_basic(Tables.at(spark, source).log, day)


# ---------------------------------------------------------------- peaks of a local day

def local_peaks(log: DataFrame, unit: str, keys=()) -> DataFrame:
    """Peaks per (keys, title) over RELEASE rows already cut to the wanted days."""
    counts = peaks.bucket_counts(log, unit, keys, peaks.local_series)
    return peaks.peaks(counts, keys, peaks.local_series_title)


def peak_local_day(log: DataFrame, day: str, unit: str) -> DataFrame:
    rows = filters.partition_day(filters.release(log), day, hours=True)
    out = peaks.with_empty_total(local_peaks(rows, unit), None, ())
    return out.orderBy(F.col("title").asc_nulls_last())


def peak_rps(log: DataFrame, day: str) -> DataFrame:
    return peak_local_day(log, day, "second")


def peak_rpm(log: DataFrame, day: str) -> DataFrame:
    return peak_local_day(log, day, "minute")


def run_peak_rps(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return peak_rps(Tables.at(spark, source).log, day)


def run_peak_rpm(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return peak_rpm(Tables.at(spark, source).log, day)


# ---------------------------------------------------------------- peaks of a UTC day

def utc_peaks(log: DataFrame, unit: str, keys=()) -> DataFrame:
    counts = peaks.bucket_counts(log, unit, keys, peaks.utc_series)
    return peaks.peaks(counts, keys, peaks.utc_series_title)


def peak_utc_day(log: DataFrame, day: str, unit: str) -> DataFrame:
    rows = filters.utc_day(filters.release(log), day)
    out = peaks.with_empty_total(utc_peaks(rows, unit), None, ())
    return out.orderBy(F.col("title").desc_nulls_last())


def peak_rps_utc_day(log: DataFrame, day: str) -> DataFrame:
    return peak_utc_day(log, day, "second")


def peak_rpm_utc_day(log: DataFrame, day: str) -> DataFrame:
    return peak_utc_day(log, day, "minute")


def run_peak_rps_utc_day(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return peak_rps_utc_day(Tables.at(spark, source).log, day)


def run_peak_rpm_utc_day(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return peak_rpm_utc_day(Tables.at(spark, source).log, day)


# ---------------------------------------------------------------- series and top seconds

def minute_traffic_series(log: DataFrame, day: str) -> DataFrame:
    """Per-minute rows per title over one local day; the null title counts every
    row with a null type. Rows without an instant belong to no minute."""
    rows = filters.partition_day(filters.release(log), day, hours=True)
    counts = peaks.bucket_counts(rows.where(F.col("log_date").isNotNull()), "minute", (), peaks.local_series)
    t = peaks.titled_counts(counts, (), peaks.local_series_title)
    return (
        t.groupBy("title", F.col("bucket").alias("minute"))
        .agg(F.sum("cnt").alias("cnt"))
        .orderBy(F.col("title").asc_nulls_last(), "minute")
    )


def run_minute_traffic_series(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    return minute_traffic_series(Tables.at(spark, source).log, day)


def peak_seconds_top(log: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest seconds of every partition day (ties: earlier second first)."""
    per_second = (
        filters.release(log)
        .where(F.col("log_date").isNotNull())
        .groupBy("log_dt", bucket(F.col("log_date"), "second").alias("second"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_k(per_second, ["log_dt"], [F.col("cnt").desc(), F.col("second").asc()], top, ["second"])
    return ranked.select("log_dt", "rank", "second", "cnt")


def run_peak_seconds_top(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    return peak_seconds_top(Tables.at(spark, source).log, top)


SECOND_COUNTS_SCHEMA = StructType([
    StructField("servicetype", StringType()),
    StructField("logtype", StringType()),
    StructField("second", TimestampNTZType()),
    StructField("cnt", LongType()),
    StructField("log_dt", StringType()),
])


def second_counts(log: DataFrame) -> DataFrame:
    """Rows per (log_dt, servicetype, logtype, second) of RELEASE traffic."""
    return (
        filters.release(log)
        .groupBy(
            "log_dt", "servicetype", "logtype",
            bucket(F.col("log_date"), "second").alias("second"),
        )
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def run_second_counts(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Store the per-second counts by partition day and return the stored table."""
    path = output_dir(spark, source, "second_counts", out_dir)
    write_partitioned(second_counts(Tables.at(spark, source).log), path, ["log_dt"])
    return read_partitioned(spark, path, SECOND_COUNTS_SCHEMA).select(
        "log_dt", "servicetype", "logtype", "second", "cnt"
    )


def peaks_from_second_counts(counts: DataFrame, day: str, unit: str = "second") -> DataFrame:
    """The local-day peak report computed from a stored per-second table
    (``second_counts``) instead of the log: seconds re-bucket to minutes, and
    service and type give the titles, so a day's peaks need only its rows."""
    rows = counts.where(F.col("log_dt") == day)
    b = F.col("second") if unit == "second" else bucket(F.col("second"), "minute")
    base = rows.select(
        b.alias("bucket"),
        peaks.service_name(F.col("servicetype")).alias("svc"),
        peaks.local_series(F.col("logtype")).alias("series"),
        "cnt",
    ).groupBy("bucket", "svc", "series").agg(F.sum("cnt").alias("cnt"))
    out = peaks.with_empty_total(peaks.peaks(base, ()), None, ())
    return out.orderBy(F.col("title").asc_nulls_last())


# ---------------------------------------------------------------- matrices

def hourly_traffic_matrix(log: DataFrame) -> DataFrame:
    """RELEASE rows per local hour of the request instant, service and type."""
    local = local_time(F.col("log_date"))
    return (
        filters.release(log)
        .groupBy(
            F.date_format(local, "yyyy-MM-dd").alias("local_day"),
            F.hour(local).cast("int").alias("local_hour"),
            "servicetype", "logtype",
        )
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def run_hourly_traffic_matrix(spark: SparkSession, source: str) -> DataFrame:
    return hourly_traffic_matrix(Tables.at(spark, source).log)


def week_over_week_types(log: DataFrame) -> DataFrame:
    """Daily RELEASE rows per (service, type) beside the same weekday a week before."""
    daily = (
        filters.release(log)
        .groupBy("log_dt", "servicetype", "logtype")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    prev = daily.select(
        F.date_format(F.date_add(F.try_to_date(F.col("log_dt"), "yyyy-MM-dd"), 7), "yyyy-MM-dd").alias("p_dt"),
        F.col("servicetype").alias("p_svc"),
        F.col("logtype").alias("p_type"),
        F.col("cnt").alias("p_cnt"),
    )
    joined = daily.join(
        prev,
        (daily["log_dt"] == prev["p_dt"])
        & daily["servicetype"].eqNullSafe(prev["p_svc"])
        & daily["logtype"].eqNullSafe(prev["p_type"]),
        "left",
    )
    prev_cnt = F.coalesce(F.col("p_cnt"), F.lit(0)).cast("long")
    return joined.select(
        "log_dt", "servicetype", "logtype", "cnt",
        prev_cnt.alias("prev_cnt"),
        F.when(prev_cnt != 0, F.try_divide((F.col("cnt") - prev_cnt).cast("double"), prev_cnt))
        .alias("change"),
    )


def run_week_over_week_types(spark: SparkSession, source: str) -> DataFrame:
    return week_over_week_types(Tables.at(spark, source).log)

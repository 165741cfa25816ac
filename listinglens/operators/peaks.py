"""Per-bucket request counts and their peaks at three title levels.

Counting happens once per (day, bucket, service, series) with a partial
aggregate on the map side, so only distinct buckets cross the shuffle. The
three levels (total, service, service + series) are one grouping-sets pass over
that small base, and each level keeps its own busiest bucket: peaks of the
levels do not add up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.labels import family, service_name, title
from listinglens.functions.timefmt import bucket

TOTAL = "Total"


def local_series(logtype: Column) -> Column:
    """Series of the local-day peaks: Listing, Search, Curation, else the raw type."""
    return family(logtype)


def local_series_title(series: Column) -> Column:
    return series


def utc_series(logtype: Column) -> Column:
    """Series of the UTC-day peaks: listing types, other types, and null types apart."""
    return (
        F.when(logtype.rlike(config.LISTING_PATTERN), F.lit("Listing"))
        .when(logtype.isNotNull(), F.lit("Search"))
        .otherwise(F.lit("Search:null"))
    )


def utc_series_title(series: Column) -> Column:
    """Listing stays Listing; the other two series both report as Search."""
    return F.when(series == "Listing", F.lit("Listing")).otherwise(F.lit("Search"))


def bucket_counts(
    log: DataFrame,
    unit: str,
    keys: Sequence[str],
    series: Callable[[Column], Column] = local_series,
) -> DataFrame:
    """Rows per (keys, bucket, svc, series); empty buckets do not appear."""
    return (
        log.select(
            *keys,
            bucket(F.col("log_date"), unit).alias("bucket"),
            service_name(F.col("servicetype")).alias("svc"),
            series(F.col("logtype")).alias("series"),
        )
        .groupBy(*keys, "bucket", "svc", "series")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def titled_counts(
    counts: DataFrame,
    keys: Sequence[str],
    series_title: Callable[[Column], Column] = local_series_title,
) -> DataFrame:
    """Per-bucket counts at the three levels with their titles: (keys, title, bucket, cnt).

    A null series gives a null title. Rows are per (level, bucket); titles can repeat.
    """
    k = [F.col(c) for c in keys]
    b, svc, ser = F.col("bucket"), F.col("svc"), F.col("series")
    grouped = counts.groupingSets(
        [[*k, b], [*k, b, svc], [*k, b, svc, ser]], *k, b, svc, ser
    ).agg(
        F.sum("cnt").alias("cnt"),
        F.grouping(svc).alias("g_svc"),
        F.grouping(ser).alias("g_ser"),
    )
    label = (
        F.when(F.col("g_svc") == 1, F.lit(TOTAL))
        .when(F.col("g_ser") == 1, svc)
        .otherwise(title(svc, series_title(ser)))
    )
    return grouped.select(*keys, label.alias("title"), "bucket", "cnt")


def peaks(
    counts: DataFrame,
    keys: Sequence[str],
    series_title: Callable[[Column], Column] = local_series_title,
) -> DataFrame:
    """Largest per-bucket count per (keys, title).

    Series that share a title (several null families, or the two Search series
    of the UTC report) merge by the larger of their peaks, not by summing. Rows
    without an instant form no busy second: their null bucket counts 0.
    """
    t = titled_counts(counts, keys, series_title)
    return t.groupBy(*keys, "title").agg(
        F.max(F.when(F.col("bucket").isNotNull(), F.col("cnt")).otherwise(0)).alias("max_request_cnt")
    )


def with_empty_total(peaks_df: DataFrame, days: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Give every day in ``days`` (or the single report when no keys) a ('Total', null)
    row when it has no rows, by merging a null Total in with ``max``."""
    spark = peaks_df.sparkSession
    if keys:
        filler = days.select(*keys).distinct()
    else:
        filler = spark.range(1).select()
    filler = filler.select(
        *keys, F.lit(TOTAL).alias("title"), F.lit(None).cast("long").alias("max_request_cnt")
    )
    return (
        peaks_df.unionByName(filler)
        .groupBy(*keys, "title")
        .agg(F.max("max_request_cnt").alias("max_request_cnt"))
    )

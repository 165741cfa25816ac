"""Demand trends: requests per day by type, region and food category.

All read production traffic. Region and category keys come from the legacy
pattern reading of the request body. The dimensions are slices of the fixed
code table (a few thousand rows that do not grow with traffic), so they are
broadcast and every trend is one scan, a map-side join, a partial aggregate and
a small shuffle of (day, name) groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.extract import parse_request, regex_id
from listinglens.functions.labels import relabel
from listinglens.operators import dimensions, filters
from listinglens.plans import defaults
from listinglens.sources.tables import Tables


def _order_trend(df: DataFrame, *extra) -> DataFrame:
    return df.orderBy(F.col("log_dt").asc_nulls_last(), F.col("cnt").desc_nulls_last(), *extra)


# ---------------------------------------------------------------- by type

def type_trend_main(log: DataFrame, as_of: str, lookback: int = defaults.LONG_LOOKBACK) -> DataFrame:
    """Main-service rows per day and raw type, labelled after grouping; the
    null type counts 0 because only non-null types are counted."""
    rows = filters.lookback(filters.traffic(log, service=config.MAIN_SERVICE), as_of, lookback)
    counts = rows.groupBy("log_dt", "logtype").agg(F.count("logtype").alias("cnt"))
    out = counts.select("log_dt", relabel(F.col("logtype"), config.MAIN_TYPE_LABELS).alias("label"), "cnt")
    return _order_trend(out)


def type_trend_courier(log: DataFrame, as_of: str, lookback: int = defaults.LONG_LOOKBACK) -> DataFrame:
    rows = filters.lookback(
        filters.traffic(log, service=config.COURIER_SERVICE, exclude=config.INQUIRY_LOGTYPE),
        as_of, lookback,
    )
    counts = rows.groupBy("log_dt", "logtype").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select("log_dt", relabel(F.col("logtype"), config.COURIER_TYPE_LABELS).alias("label"), "cnt")
    return _order_trend(out)


def run_type_trend_main(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                        lookback: int = defaults.LONG_LOOKBACK) -> DataFrame:
    return type_trend_main(Tables.at(spark, source).log, as_of, lookback)


def run_type_trend_courier(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                           lookback: int = defaults.LONG_LOOKBACK) -> DataFrame:
    return type_trend_courier(Tables.at(spark, source).log, as_of, lookback)


# ---------------------------------------------------------------- keyed requests

def main_non_search(log: DataFrame) -> DataFrame:
    """Main-service production requests other than search (null types dropped)."""
    return filters.traffic(log, service=config.MAIN_SERVICE, exclude=config.MAIN_SEARCH_LOGTYPE)


def courier_listing(log: DataFrame) -> DataFrame:
    return filters.traffic(log, service=config.COURIER_SERVICE, include=[config.COURIER_LISTING_LOGTYPE])


def with_regex_keys(log: DataFrame, extract: str = "regex") -> DataFrame:
    """Region and category keys of each request.

    ``extract='regex'`` is the legacy pattern reading the reports were built on
    (a blank or quote after the colon makes the key match nothing);
    ``extract='json'`` reads the body as JSON and tolerates both.
    """
    if extract == "json":
        body = parse_request(F.col("request"), (config.SMALL_REGION_KEY, config.CATEGORY_KEY))
        small, cat = body.getField(config.SMALL_REGION_KEY), body.getField(config.CATEGORY_KEY)
    elif extract == "regex":
        small = regex_id(F.col("request"), config.SMALL_REGION_KEY)
        cat = regex_id(F.col("request"), config.CATEGORY_KEY)
    else:
        raise ValueError(f"extract must be 'regex' or 'json', not {extract!r}")
    return log.select("log_dt", small.alias("small"), cat.alias("cat"))


# ---------------------------------------------------------------- by province

def province_counts(rows: DataFrame, codes: DataFrame, keys=("log_dt",), extract: str = "regex", counted="small") -> DataFrame:
    prov = dimensions.broadcast_dim(dimensions.region_to_province(codes), codes)
    joined = with_regex_keys(rows, extract).join(prov, F.col("small") == prov["small_cd"])
    return joined.groupBy(F.col("large_nm").alias("province"), *keys).agg(F.count(counted).alias("cnt"))


def province_trend(log: DataFrame, codes: DataFrame, as_of: str,
                   lookback: int = defaults.SHORT_LOOKBACK, extract: str = "regex") -> DataFrame:
    rows = filters.lookback(main_non_search(log), as_of, lookback)
    out = province_counts(rows, codes, extract=extract).select("province", "log_dt", "cnt")
    return _order_trend(out, F.col("province").asc_nulls_last())


def province_day(log: DataFrame, codes: DataFrame, day: str, extract: str = "regex") -> DataFrame:
    """One day's requests per province name; those of provinces without a name count 0."""
    rows = filters.partition_day(main_non_search(log), day, hours=False)
    return province_counts(rows, codes, keys=(), extract=extract, counted="large_nm").orderBy(F.col("cnt").desc())


def run_province_trend(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                       lookback: int = defaults.SHORT_LOOKBACK) -> DataFrame:
    t = Tables.at(spark, source)
    return province_trend(t.log, t.codes, as_of, lookback)


def run_province_day(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    t = Tables.at(spark, source)
    return province_day(t.log, t.codes, day)


# ---------------------------------------------------------------- by district

def district_counts(rows: DataFrame, codes: DataFrame, keys=("log_dt",), extract: str = "regex") -> DataFrame:
    """Courier listing rows per district name; a null name counts 0."""
    dist = dimensions.broadcast_dim(dimensions.region_to_district(codes), codes)
    joined = with_regex_keys(rows, extract).join(dist, F.col("small") == dist["small_cd"])
    return joined.groupBy(*keys, F.col("middle_nm").alias("district")).agg(
        F.count("middle_nm").alias("cnt")
    )


def district_trend(log: DataFrame, codes: DataFrame, as_of: str,
                   lookback: int = defaults.LONG_LOOKBACK, extract: str = "regex") -> DataFrame:
    rows = filters.lookback(courier_listing(log), as_of, lookback)
    return _order_trend(district_counts(rows, codes, extract=extract), F.col("district").asc_nulls_last())


def district_day(log: DataFrame, codes: DataFrame, day: str, extract: str = "regex") -> DataFrame:
    rows = filters.partition_day(courier_listing(log), day, hours=False)
    return district_counts(rows, codes, keys=(), extract=extract).orderBy(
        F.col("cnt").desc(), F.col("district").asc_nulls_last()
    )


def run_district_trend(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                       lookback: int = defaults.LONG_LOOKBACK) -> DataFrame:
    t = Tables.at(spark, source)
    return district_trend(t.log, t.codes, as_of, lookback)


def run_district_day(spark: SparkSession, source: str, day: str = defaults.DAY) -> DataFrame:
    t = Tables.at(spark, source)
    return district_day(t.log, t.codes, day)


# ---------------------------------------------------------------- by category

def category_counts(keyed: DataFrame, codes: DataFrame, keys) -> DataFrame:
    """Rows per (keys, category name) over lenient active categories; the
    null-name group is left out (its count of names is 0)."""
    cats = dimensions.broadcast_dim(dimensions.active_categories(codes, lenient=True), codes)
    joined = keyed.join(cats, F.col("cat") == cats["category_id"])
    return (
        joined.groupBy(*keys, F.col("category_nm").alias("category"))
        .agg(F.count("category_nm").alias("cnt"))
        .where(F.col("cnt") > 0)
    )


def category_trend(log: DataFrame, codes: DataFrame, as_of: str,
                   lookback: int = defaults.LONG_LOOKBACK, extract: str = "regex") -> DataFrame:
    rows = filters.lookback(main_non_search(log), as_of, lookback)
    return _order_trend(category_counts(with_regex_keys(rows, extract), codes, ["log_dt"]))


def province_category_trend(log: DataFrame, codes: DataFrame, as_of: str,
                            lookback: int = defaults.SHORT_LOOKBACK, name: str = "",
                            code: str = defaults.PROVINCE_CODE) -> DataFrame:
    """Category trend within the province matching ``name`` or ``code``."""
    rows = filters.lookback(main_non_search(log), as_of, lookback)
    prov = dimensions.region_to_province(codes).where(
        filters.name_or_code(F.col("large_nm"), F.col("large_cd"), name, code)
    )
    keyed = with_regex_keys(rows).join(dimensions.broadcast_dim(prov, codes), F.col("small") == prov["small_cd"])
    return _order_trend(category_counts(keyed, codes, ["log_dt"]))


def province_category_matrix(log: DataFrame, codes: DataFrame, as_of: str,
                             lookback: int = defaults.SHORT_LOOKBACK) -> DataFrame:
    """Rows per (day, province name, category name) for every province at once."""
    rows = filters.lookback(main_non_search(log), as_of, lookback)
    prov = dimensions.broadcast_dim(dimensions.region_to_province(codes), codes)
    keyed = with_regex_keys(rows).join(prov, F.col("small") == prov["small_cd"]).withColumnRenamed(
        "large_nm", "province"
    )
    out = category_counts(keyed, codes, ["log_dt", "province"])
    return out.select("log_dt", "province", "category", "cnt").orderBy(
        F.col("log_dt").asc_nulls_last(), F.col("province").asc_nulls_last(), F.col("cnt").desc()
    )


def run_category_trend(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                       lookback: int = defaults.LONG_LOOKBACK) -> DataFrame:
    t = Tables.at(spark, source)
    return category_trend(t.log, t.codes, as_of, lookback)


def run_province_category_trend(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                                lookback: int = defaults.SHORT_LOOKBACK, name: str = "",
                                code: str = defaults.PROVINCE_CODE) -> DataFrame:
    t = Tables.at(spark, source)
    return province_category_trend(t.log, t.codes, as_of, lookback, name, code)


def run_province_category_matrix(spark: SparkSession, source: str, as_of: str = defaults.AS_OF,
                                 lookback: int = defaults.SHORT_LOOKBACK) -> DataFrame:
    t = Tables.at(spark, source)
    return province_category_matrix(t.log, t.codes, as_of, lookback)


def category_share_trend(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Each food category's share of a province's main-service non-search requests
    per partition day, beside its share on the same weekday a week earlier.

    Counts come from the same star join as the province-category matrix over the
    whole log; shares are windows over the small aggregated (day, province) groups.
    """
    prov = dimensions.broadcast_dim(dimensions.region_to_province(codes), codes)
    keyed = with_regex_keys(main_non_search(log)).join(prov, F.col("small") == prov["small_cd"]).withColumnRenamed(
        "large_nm", "province"
    )
    counts = category_counts(keyed, codes, ["log_dt", "province"])
    total = F.sum("cnt").over(Window.partitionBy("log_dt", "province"))
    shares = counts.select("log_dt", "province", "category", "cnt", (F.col("cnt") / total).alias("share"))
    prev = shares.select(
        F.date_format(F.date_add(F.try_to_date(F.col("log_dt"), "yyyy-MM-dd"), 7), "yyyy-MM-dd").alias("p_dt"),
        F.col("province").alias("p_prov"), F.col("category").alias("p_cat"), F.col("share").alias("prev_share"),
    )
    out = shares.join(
        prev,
        (shares["log_dt"] == prev["p_dt"]) & shares["province"].eqNullSafe(prev["p_prov"])
        & (shares["category"] == prev["p_cat"]),
        "left",
    )
    return out.select(
        "log_dt", "province", "category", "cnt", "share", "prev_share",
        (F.col("share") - F.col("prev_share")).alias("change"),
    )


def run_category_share_trend(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return category_share_trend(t.log, t.codes)

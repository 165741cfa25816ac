"""An index of the log partitions that show each shop, so that looking into a shop reads only those."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens.operators import elements, filters
from listinglens.plans import defaults
from listinglens.plans.exposure import impression_detail
from listinglens.session import output_dir
from listinglens.sources.sinks import read_replaced, write_replacing, write_table
from listinglens.sources.tables import Tables, spread
from listinglens.streaming.sources import exists

PARTITION = ["log_dt", "log_hour"]
INDEX = StructType().add("shop_id", "string").add("appearances", "long").add("log_dt", "string").add("log_hour", "integer")
_SEEN = "log_dt string, log_hour int, files bigint, stamp bigint"


def in_partitions(partitions) -> Column:
    """Rows of the given (log_dt, log_hour) partitions, nulls being equal."""
    days = defaultdict(list)
    for day, hour in partitions:
        days[day].append(-1 if hour is None else hour)
    chosen = F.lit(False)
    for day, hours in days.items():
        chosen = chosen | (F.col("log_dt").eqNullSafe(day) & F.coalesce("log_hour", F.lit(-1)).isin(hours))
    return chosen


def _stamps(log: DataFrame) -> dict[tuple, tuple]:
    """What each partition's files look like by path, size and time; no data column is read. There
    is one entry for each hour of the log's age, so they fit the driver."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = log.select(*PARTITION, file.alias("file")).distinct()
    stamps = files.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("files"), F.bit_xor("file").alias("stamp"))
    return {(r.log_dt, r.log_hour): (r.files, r.stamp) for r in stamps.collect()}


def shop_partition_index(log: DataFrame, base: str) -> DataFrame:
    """(shop_id, log_dt, log_hour, appearances), kept as a table under ``base``.

    A run reads only partitions whose files are new or have changed since the last one. They are
    noted when their rows are stored, so a stopped run reads them again and replaces what it had
    written. ``log`` must come straight from files or a catalog table."""
    spark, index, notes = log.sparkSession, f"{base}/index", f"{base}/partitions"
    seen = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.schema(_SEEN).parquet(notes).collect()} if exists(spark, notes) else {}
    now = _stamps(log)
    changed = [p for p, stamp in now.items() if seen.get(p) != stamp]
    gone = [p for p in seen if p not in now]
    if changed or gone or not exists(spark, index):
        rows = log if len(changed) == len(now) else log.where(in_partitions(changed))
        counts = elements.shop_hits(spread(rows), *PARTITION).groupBy("shop_id", *PARTITION).agg(F.sum("hits").alias("appearances"))
        keys = spark.createDataFrame(changed + gone, "log_dt string, log_hour int")
        write_replacing(counts.select(INDEX.fieldNames()), index, PARTITION, keys)
    if now != seen:
        write_table(spark.createDataFrame([(*p, *stamp) for p, stamp in now.items()], _SEEN), notes)
    return read_replaced(spark, index, INDEX).select("shop_id", *PARTITION, "appearances")


def log_of_shops(log: DataFrame, index: DataFrame, shop_pattern: str) -> DataFrame:
    """The log's partitions that show a shop whose number matches ``shop_pattern``."""
    found = index.where(filters.regex_search(F.col("shop_id"), shop_pattern)).select(*PARTITION).distinct()
    return log.where(in_partitions((r.log_dt, r.log_hour) for r in found.collect()))


def indexed_impression_detail(
    spark: SparkSession, source: str, out_dir: str | None = None, shop_pattern: str = defaults.SHOP_NO, **params
) -> DataFrame:
    """``impression_detail`` from the partitions that the index lists, after bringing it up to date."""
    t = Tables.at(spark, source)
    index = shop_partition_index(t.log, output_dir(spark, source, "shop_partition_index", out_dir))
    return impression_detail(log_of_shops(t.log, index, shop_pattern), t.shops, t.codes, shop_pattern=shop_pattern, **params)


def run_shop_partition_index(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    return shop_partition_index(Tables.at(spark, source).log, output_dir(spark, source, "shop_partition_index", out_dir))

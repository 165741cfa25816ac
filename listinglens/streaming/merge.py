"""Keeping a stored table of daily request counts current as the log grows.

The log arrives as whole (log_dt, log_hour) partitions. The counts of each, by the local
day of the requests, are stored under the partition's own name, then the local days they
touch are rebuilt from all stored counts, and last the partition is noted as merged. A run
reads only partitions not yet noted, some at a time. Merging a partition again replaces its
counts, so it changes nothing, and after a stop the next run goes on with the first
partition not noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from listinglens import config
from listinglens.functions.timefmt import local_day
from listinglens.session import output_dir
from listinglens.sources.sinks import write_partitioned
from listinglens.sources.tables import Tables
from listinglens.streaming.sources import exists

KEYS = ["local_day", "servicetype", "logtype"]
ARRIVAL = ["log_dt", "log_hour"]
PARTIALS_SCHEMA = StructType([
    StructField("local_day", StringType()), StructField("servicetype", StringType()),
    StructField("logtype", StringType()), StructField("cnt", LongType()),
    StructField("log_dt", StringType()), StructField("log_hour", IntegerType()),
])
COUNTS_SCHEMA = StructType([
    StructField("servicetype", StringType()), StructField("logtype", StringType()),
    StructField("cnt", LongType()), StructField("local_day", StringType()),
])


def partition_counts(rows: DataFrame) -> DataFrame:
    """Counts of log rows per arrival partition and (local_day, servicetype, logtype)."""
    return (
        rows.where((F.col("env") == config.RELEASE) & F.col("log_date").isNotNull())
        .groupBy(*ARRIVAL, local_day(F.col("log_date")).alias("local_day"), "servicetype", "logtype")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def merge_partitions(log: DataFrame, partitions: list[tuple[str, int]], base: str) -> None:
    """Count ``partitions`` of the log, rebuild the local days they touch and note them as merged."""
    spark = log.sparkSession
    wanted = spark.createDataFrame(partitions, "log_dt string, log_hour int")
    days = sorted({d for d, _ in partitions})

    def of_these(rows):
        return rows.where(F.col("log_dt").isin(days)).join(F.broadcast(wanted), ARRIVAL, "left_semi")

    write_partitioned(partition_counts(of_these(log)), f"{base}/partials", ARRIVAL)
    if exists(spark, f"{base}/partials"):
        stored = spark.read.schema(PARTIALS_SCHEMA).parquet(f"{base}/partials")
        touched = of_these(stored).select("local_day").distinct()
        totals = stored.join(touched, "local_day", "left_semi").groupBy(*KEYS).agg(F.sum("cnt").alias("cnt"))
        write_partitioned(totals.select("servicetype", "logtype", "cnt", "local_day"), f"{base}/counts", ["local_day"])
    wanted.coalesce(1).write.mode("append").parquet(f"{base}/merged")


def unmerged(log: DataFrame, base: str) -> list[tuple[str, int]]:
    """The log's arrival partitions that are not merged yet, in stored order."""
    spark = log.sparkSession
    there = log.select(*ARRIVAL).distinct()
    if exists(spark, f"{base}/merged"):
        there = there.join(spark.read.parquet(f"{base}/merged").distinct(), ARRIVAL, "left_anti")
    return [tuple(r) for r in there.orderBy(*ARRIVAL).collect()]


def daily_counts_merge(spark: SparkSession, source: str, out_dir: str | None = None,
                       hours_per_batch: int = 168, batches: int | None = None) -> DataFrame:
    """Merge the partitions that arrived since the last run, ``hours_per_batch`` at a time
    (``batches`` limits the run, as a stop would), and return the stored table."""
    base = output_dir(spark, source, "daily_counts_merge", out_dir)
    log = Tables.at(spark, source).log
    new = unmerged(log, base)
    for no, start in enumerate(range(0, len(new), hours_per_batch)):
        if batches is not None and no >= batches:
            break
        merge_partitions(log, new[start:start + hours_per_batch], base)
    path = f"{base}/counts"
    table = spark.read.schema(COUNTS_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], COUNTS_SCHEMA)
    return table.select(*KEYS, "cnt")


def run_daily_counts_merge(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    return daily_counts_merge(spark, source, out_dir)

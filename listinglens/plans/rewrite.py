"""New copies of the log in a better form: one list format for all history, and a log without
late rows and retried writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.timefmt import local_day, local_time
from listinglens.plans.cache import row_digest
from listinglens.session import output_dir
from listinglens.sources import schemas
from listinglens.sources.sinks import read_partitioned, write_partitioned, write_table
from listinglens.sources.tables import Tables
from listinglens.streaming.sources import exists

PARTITION = ["log_dt", "log_hour"]


def _read(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, schemas.REQUEST_LOG).select(schemas.REQUEST_LOG.fieldNames())


def current_element(element: Column) -> Column:
    """A bare shop number as the JSON element that holds it; anything else as it is. A number with
    a leading zero is quoted, as JSON has none."""
    quote = F.when(element.rlike(r"\A0[0-9]"), '"').otherwise("")
    return F.when(
        element.rlike(r"\A[0-9]+\z"), F.concat(F.lit('{"shopNumber":'), quote, element, quote, F.lit("}"))
    ).otherwise(element)


def upgrade_result_lists(log: DataFrame, base: str) -> DataFrame:
    """The log with all result lists in the current form, stored by day and hour under ``base``.

    Each day is written by itself and then noted as finished. A run that was stopped goes on after
    the days that it had finished, and writes the day it was at anew; a later run starts afresh."""
    spark, table, notes = log.sparkSession, f"{base}/request_log", f"{base}/finished"
    finished = {r.log_dt for r in spark.read.schema("log_dt string").parquet(notes).collect()} if exists(spark, notes) else set()
    days = [r.log_dt for r in log.select("log_dt").distinct().orderBy("log_dt").collect()]
    for day in days:
        if day not in finished:
            rows = log.where(F.col("log_dt") == day).withColumn("resultshops", F.transform("resultshops", current_element))
            write_partitioned(rows, table, PARTITION)
            spark.createDataFrame([(day,)], "log_dt string").write.mode("append").parquet(notes)
    write_table(spark.createDataFrame([], "log_dt string"), notes)
    return _read(spark, table).where(F.col("log_dt").isin(days))


def repaired(log: DataFrame) -> DataFrame:
    """Every request once, in the partition of its own local day and hour. Rows without an instant
    stay where they are. Copies are told by a digest, so lists and bodies are not compared."""
    moved = log.withColumns({
        "log_dt": F.coalesce(local_day(F.col("log_date")), "log_dt"),
        "log_hour": F.coalesce(F.hour(local_time(F.col("log_date"))), "log_hour").cast("int"),
    })
    return moved.withColumn("_row", row_digest(moved)).dropDuplicates([*PARTITION, "_row"]).drop("_row")


def repair_log(log: DataFrame, base: str) -> DataFrame:
    """The repaired log, stored by day and hour under ``base``. It appears when the whole run has
    ended, so a stopped run leaves the earlier copy and is restarted by running it again."""
    path = f"{base}/request_log"
    repaired(log).hint("rebalance", *map(F.col, PARTITION)).write.mode("overwrite").partitionBy(*PARTITION).parquet(path)
    return _read(log.sparkSession, path)


def run_upgrade_result_lists(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    return upgrade_result_lists(Tables.at(spark, source).log, output_dir(spark, source, "upgrade_result_lists", out_dir))


def run_repair_log(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    return repair_log(Tables.at(spark, source).log, output_dir(spark, source, "repair_log", out_dir))

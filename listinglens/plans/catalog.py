"""Publishes the log and its dimension tables under names, so that reports and people can read
them without knowing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens.session import output_dir
from listinglens.sources.tables import CATALOG, Tables


def _publish(df: DataFrame, schema: StructType, name: str, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``df`` under ``path`` and let the table ``name`` point there, in place of any table of
    that name. The declared types hold, also for partition columns made up of digits."""
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    dealt = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {dealt} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def publish_log_tables(spark: SparkSession, source: str, database: str = "", out_dir: str | None = None) -> str:
    """Publish ``request_log`` (by day and hour), ``codes`` and ``shops`` with all their rows and
    columns; gives the source name by which every report reads them. A rerun replaces them."""
    t, base = Tables.at(spark, source), output_dir(spark, source, f"publish_log_tables/{database or 'current'}", out_dir)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df, partition_by in (("request_log", t.log, ("log_dt", "log_hour")), ("codes", t.codes, ()), ("shops", t.shops, ())):
        _publish(df, df.schema, f"{database}.{name}" if database else name, f"{base}/{name}", partition_by)
    return f"{CATALOG}{database}"


def table_summary(spark: SparkSession, source: str) -> DataFrame:
    """(table_name, log_dt, log_hour, row_cnt, first_time, last_time) of a source's log partitions
    and dimension tables."""
    t = Tables.at(spark, source)
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("log_dt", "string"), ("log_hour", "int"))]
    times = [F.min("log_date").alias("first_time"), F.max("log_date").alias("last_time")]
    out = t.log.groupBy("log_dt", "log_hour").agg(F.count(F.lit(1)).alias("row_cnt"), *times)
    out = out.select(F.lit("request_log").alias("table_name"), "*")
    for name, df in (("codes", t.codes), ("shops", t.shops)):
        no_times = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("first_time", "last_time")]
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(name).alias("table_name"), *none, "row_cnt", *no_times))
    return out


def run_publish_log_tables(spark: SparkSession, source: str, database: str = "", out_dir: str | None = None) -> DataFrame:
    return table_summary(spark, publish_log_tables(spark, source, database, out_dir))

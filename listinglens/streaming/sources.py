"""The request log read as a stream, and tables kept current from its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.session import prepare
from listinglens.sources import schemas
from listinglens.sources.sinks import write_partitioned


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p)


def stream_path(spark: SparkSession, path: str) -> str:
    """A file source path for a table given as a folder or as one Parquet file.

    A folder is read as it is, which keeps its partition columns. A file stream takes no
    single file, so that becomes a pattern matching the file alone.
    """
    fs, p = _path(spark, path)
    return path.rstrip("/") + "*" if fs.exists(p) and fs.getFileStatus(p).isFile() else path


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream with its declared schema, oldest files first."""
    reader = prepare(spark).readStream.schema(schemas.REQUEST_LOG).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def in_days(column: Column, days: list) -> Column:
    """True where the day is one of ``days``, which may hold null."""
    return F.coalesce(column.isin([d for d in days if d is not None]), F.lit(False)) | (
        column.isNull() & F.lit(None in days)
    )


def keep_current(
    rows: DataFrame,
    base: str,
    day: str,
    count: Callable[[DataFrame], DataFrame],
    total: Callable[[DataFrame], DataFrame],
) -> None:
    """Process all that the stream ``rows`` has, and bring the table ``base``/result up to date.

    ``count`` turns a micro-batch into partial counts; ``total`` turns all partial counts of
    some days into those days' rows. Both have the column ``day``, by which they are stored.
    Partial counts are stored under their batch's number, so a batch that is repeated after
    a stop replaces what it wrote before. The days it touched are then rebuilt from all their
    partial counts, which also mends a day whose last rebuild was cut short. There is no
    state to evict, hence no row is too late to count.
    """
    spark = rows.sparkSession
    partials, result = f"{base}/partials", f"{base}/result"

    def merge(batch: DataFrame, number: int) -> None:
        counts = count(batch).withColumn("batch", F.lit(number).cast("long"))
        write_partitioned(counts, partials, [day, "batch"])
        if not exists(batch.sparkSession, partials):
            return
        kept = batch.sparkSession.read.schema(counts.schema).parquet(partials)
        days = [r[0] for r in kept.where(F.col("batch") == number).select(day).distinct().collect()]
        if days:
            write_partitioned(total(kept.where(in_days(F.col(day), days))), result, [day])

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def read_current(spark: SparkSession, base: str, schema) -> DataFrame:
    """The table that :func:`keep_current` maintains; empty before its first row."""
    path = f"{base}/result"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)

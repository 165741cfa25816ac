"""Partitioned table writers.

Reports are stored partitioned by their day (or ticket). A write replaces only
the partitions present in the written rows (dynamic overwrite), and Spark's
commit protocol stages files until the job commits, so a stopped or failed
write leaves earlier partitions complete and no partly written partition
behind; rerunning the job is the restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], cluster: bool = True) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for.

    ``cluster`` gathers each partition's rows first, giving one file per small
    partition, while adaptive execution deals a large one out to several tasks. The
    log itself is written without it, each task writing its own files.
    """
    if cluster:
        df = df.hint("rebalance", *map(F.col, partition_by))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def write_replacing(df: DataFrame, path: str, partition_by: Sequence[str], keys: DataFrame,
                    cluster: bool = True) -> None:
    """Like :func:`write_partitioned`, but every partition named in ``keys`` is
    replaced even when ``df`` has no rows for it.

    Each such partition also receives one marker row (data columns null,
    ``_marker`` true), so a rerun whose result for a partition became empty
    still replaces the old rows. Read with :func:`read_replaced`.
    """
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    markers = keys.select(*partition_by).distinct().select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in data_cols], *partition_by,
        F.lit(True).alias("_marker"),
    )
    rows = df.select(*[f.name for f in data_cols], *partition_by, F.lit(False).alias("_marker"))
    write_partitioned(rows.unionByName(markers.coalesce(8) if not cluster else markers), path, partition_by, cluster)


def read_replaced(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a table written by :func:`write_replacing`, markers left out."""
    from pyspark.sql.types import BooleanType, StructField, StructType

    full = StructType(list(schema.fields) + [StructField("_marker", BooleanType())])
    return spark.read.schema(full).parquet(path).where(~F.col("_marker")).drop("_marker")

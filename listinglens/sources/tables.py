"""Readers of the four input tables.

A source is a folder holding ``request_log``, ``codes``, ``shops`` and
``support_tickets`` as Parquet (a file or a partitioned folder each), and
``bulk_tickets`` for the jobs that read it. Or it is ``catalog:`` and the name of a database
that holds tables of these names, ``catalog:`` alone for the current one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listinglens.session import prepare
from listinglens.sources import schemas


CATALOG = "catalog:"


def table_path(source: str, name: str, suffix: str = ".parquet") -> str:
    return f"{source.rstrip('/')}/{name}{suffix}"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The request log with its declared schema (partition columns not inferred)."""
    return spark.read.schema(schemas.REQUEST_LOG).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan with fewer input splits than the cluster has cores a
    round-robin repartition to that many.

    A small log (a single Parquet row group) is otherwise read, parsed and
    judged by one task. A large log has far more splits than cores, so this is
    a no-op there. Filters and column pruning still reach the scan, since
    Catalyst pushes them below a repartition.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the context (remote clients) keep the scan as is.
        return df
    return df.repartition(cores) if splits < cores else df


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CODES).parquet(path)


def read_shops(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SHOPS).parquet(path)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SUPPORT_TICKETS).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables of one source."""

    spark: SparkSession
    source: str

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> "Tables":
        return cls(prepare(spark), source)

    def path(self, name: str) -> str:
        return table_path(self.source, name)

    def _read(self, name: str, reader, schema: StructType) -> DataFrame:
        if not self.source.startswith(CATALOG):
            return reader(self.spark, self.path(name))
        database = self.source.removeprefix(CATALOG)
        return self.spark.table(f"{database}.{name}" if database else name).select(schema.fieldNames())

    @property
    def log(self) -> DataFrame:
        return self._read("request_log", read_log, schemas.REQUEST_LOG)

    @property
    def spread_log(self) -> DataFrame:
        """The log for jobs that parse every body or result element: spread over
        the cores when the input has fewer splits than that (see ``spread``)."""
        return spread(self.log)

    @property
    def codes(self) -> DataFrame:
        return self._read("codes", read_codes, schemas.CODES)

    @property
    def shops(self) -> DataFrame:
        return self._read("shops", read_shops, schemas.SHOPS)

    @property
    def tickets(self) -> DataFrame:
        return self._read("support_tickets", read_tickets, schemas.SUPPORT_TICKETS)

    @property
    def bulk_tickets(self) -> DataFrame:
        """Investigations filed in bulk, in the form of ``tickets``."""
        return self._read("bulk_tickets", read_tickets, schemas.SUPPORT_TICKETS)

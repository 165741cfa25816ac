"""Session settings the jobs rely on, and where they keep what they write."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    ``log_date`` is a UTC instant stored without a zone, and ``date_trunc``
    goes through the session zone, so buckets are only right under UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or pass an explicit output folder"
        )
    return root.rstrip("/")


def _tag(source: str) -> str:
    """A short, readable and stable folder name for a source location."""
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", source.rstrip("/").split("/")[-1]) or "root"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


# Version of the stored layouts (tables and stream state) kept under the shared
# folder; raised when a layout changes, so old state is never resumed by new code.
LAYOUT_VERSION = "4"


def output_dir(spark: SparkSession, source: str, job: str, out_dir: str | None = None) -> str:
    """Folder for a job's stored tables: ``out_dir`` when given, else one per source
    under the shared checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/listinglens-v{LAYOUT_VERSION}/{_tag(source)}/{job}"

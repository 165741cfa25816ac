"""What the text operators share: reading documents, stored tables, labelled samples."""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.session import checkpoint_root, prepare
from listinglens.sources.tables import table_path

# ASCII white space, as word splitting and the patterns below know it.
WORD = r"[^\x20\x09-\x0D]+"


BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Limit the batches that Python workers get by bytes, as a few thousand long texts
    would not fit beside each other."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name, str(2**31 - 1)).removesuffix("b")) > BATCH_BYTES:
        spark.conf.set(name, BATCH_BYTES)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    small_batches(spark)
    return prepare(spark).read.parquet(table_path(source, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder and
    read back. Later steps read these files, so a lost executor costs no earlier step."""
    small_batches(df.sparkSession)
    path = f"{checkpoint_root(df.sparkSession)}/listinglens-text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold 0 .. folds-1 of a document: CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int = 20_000
) -> pd.DataFrame:
    """At most ``rows`` (text, label) rows for each label value 0 and 1, for fitting a model.

    The ids are chosen by hash from the narrow label table; only their texts are read.
    Texts over ``max_chars`` stay out of the sample (not out of scoring), which bounds
    what the driver holds. Rows without a label, or labelled but without a document,
    are passed over.
    """
    chosen = None
    for value in (0, 1):
        part = (
            labels.where(F.col(label) == value)
            .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("_id"), "_id")
            .limit(rows)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = (
        documents.select(F.col("doc_id").alias("_id"), "text")
        .where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
        .join(F.broadcast(chosen), "_id")
    )
    sample = texts.toPandas().sort_values(["_id", "label", "text"], ignore_index=True)
    return sample[["text", "label"]].assign(text=sample.text.fillna(""))


_NO_ID = -(2**63)


def id_and_text(documents: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, text, *more) for operators on Arrow arrays; a null id travels as a number
    that :func:`ids_back` turns into null again."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id")
    return documents.select(doc_id, F.col("text").cast("string").alias("text"), *more)


def ids_back(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))

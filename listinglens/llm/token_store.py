"""Stores a corpus as compressed token ids in document order, and reads it back.

Documents are dealt out by ranges of ``doc_id``. Each task encodes its range and closes a
segment whenever it holds enough ids. A segment is one row: its documents' ids and sizes,
and one message of :mod:`listinglens.llm.range_coder`, whose blocks are independent and
checksummed. Segments are kept in Parquet, so Spark's commit protocol covers lost
executors and any store that Spark can write to will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm import range_coder
from listinglens.llm.common import id_and_text, ids_back, read_table, stored, tokenizer_file
from listinglens.llm.token_ids import encoder, slices

SEGMENTS = "part int, first bigint, doc_ids array<bigint>, sizes array<bigint>, message binary"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def encode_documents(
    documents: DataFrame, vocabulary: str, end_id: int = 2, segment_ids: int = 4_000_000
) -> DataFrame:
    """Segments of all documents in ascending ``doc_id``. ``part`` numbers the ranges in
    order; ``first`` counts the ids of the range before the segment.

    Null texts are stored as empty ones, which have only their end id. Repeated rows are
    stored as often as they come, those without an id first. A text is never split over segments."""

    def run(batches):
        from pyspark import TaskContext

        enc, part, first = encoder(vocabulary), TaskContext.get().partitionId(), 0
        open_ids, open_docs, open_sizes = [], [], []

        def close():
            nonlocal first
            ids, docs, sizes = (np.concatenate(x) for x in (open_ids, open_docs, open_sizes))
            row = pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([range_coder.encode(ids)], pa.binary())],
                ["part", "first", "doc_ids", "sizes", "message"],
            )
            first += len(ids)
            for x in (open_ids, open_docs, open_sizes):
                x.clear()
            return row

        for batch in batches:
            for rows in slices(batch):
                ids, sizes = enc.encode(rows.column("text"), end_id)
                open_ids.append(ids)
                open_docs.append(rows.column("doc_id").to_numpy())
                open_sizes.append(sizes)
                if sum(map(len, open_ids)) >= segment_ids:
                    yield close()
        if open_ids:
            yield close()

    return (
        id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, SEGMENTS)
    )


def decode_documents(segments: DataFrame) -> DataFrame:
    """One row per stored document: its place in the whole corpus and its ids as
    little-endian unsigned 32-bit integers. A damaged block fails the job.

    The totals of the ranges, one number for each task that wrote, are added up on the
    driver; every other sum is within a range and was stored with it."""
    parts = sorted(
        segments.groupBy("part").agg(F.max(F.col("first") + F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).collect()
    )
    before, total = {}, 0
    for part, size in parts:
        before[part] = total
        total += size

    def run(batches):
        for batch in batches:
            for part, first, docs, sizes, message in zip(*batch.columns):
                ids, sizes = range_coder.decode(message.as_py()), sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                places = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                yield pa.record_batch(
                    [docs.values, pa.array(before[part.as_py()] + first.as_py() + ends - sizes), pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, places, pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return ids_back(segments.mapInArrow(run, DOCUMENTS))


def run_token_store(spark: SparkSession, source: str) -> DataFrame:
    """Stores all documents as coded ids, reads them back and gives each one's place,
    size and checksum."""
    segments = stored(encode_documents(read_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json")), "ids")
    return decode_documents(segments).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

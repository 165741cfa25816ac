"""Packs documents into training sequences of a fixed length, in stored order.

The ids of a split of the table form one stream. A sequence may end after a document,
after a sentence or, inside long sentences, at regular marks. Dynamic programming picks
the ends that minimise padding plus a penalty for what they cut: with costs
``padding + penalty`` the best predecessor of an end is the minimum of a sliding window,
which a monotone queue keeps in constant time. Splits are packed by themselves, so
nothing is shuffled; each leaves one partly filled sequence.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import id_and_text, ids_back, read_table, tokenizer_file
from listinglens.llm.token_ids import encoder, slices

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)
SENTENCE_MARKS = (".", "!", "?", "...", "!!", "。", "！", "？")


def best_ends(ends: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """The sequence ends, chosen from the ascending ``ends`` (the last is always one),
    that minimise padding plus penalties. No two neighbours in ``ends``, nor 0 and the
    first, may lie over ``capacity`` apart."""
    places, costs = [0, *ends.tolist()], [0.0, *penalties.tolist()]
    total, came = [0.0] * len(places), [0] * len(places)
    window: deque[int] = deque([0])
    for j in range(1, len(places)):
        here = places[j]
        while here - places[window[0]] > capacity:
            window.popleft()
        i = window[0]
        total[j] = total[i] + capacity - (here - places[i]) + costs[j]
        came[j] = i
        value = total[j] + here
        while window and total[window[-1]] + places[window[-1]] >= value:
            window.pop()
        window.append(j)
    chosen, j = [], len(places) - 1
    while j:
        chosen.append(places[j])
        j = came[j]
    return chosen[::-1]


def _candidates(ids, doc_ends, sentence_end, capacity, sentence_cost, inner_cost):
    """Allowed ends in a stream and their penalties: documents' ends are free."""
    cost = np.full(len(ids) + 1, np.inf)
    step = max(1, min(128, capacity // 2))
    cost[step::step] = inner_cost
    cost[1:][sentence_end[ids]] = sentence_cost
    cost[doc_ends] = 0
    cost[0], cost[-1] = np.inf, 0
    ends = np.flatnonzero(np.isfinite(cost))
    return ends, cost[ends]


def pack(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 1,
    sentence_cost: float = 8.0,
    inner_cost: float = 48.0,
) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its length, its
    sequence and its place there, and its ids as little-endian unsigned 32-bit integers.

    Every id, the closing ``end_id`` included, lies in exactly one piece, and sequences
    have no gaps before their padding. Null and empty texts are one end id; a text longer
    than a sequence is cut at sentences; repeated rows are packed each by itself; further
    columns are ignored; an empty table gives no rows. ``sentence_cost`` and
    ``inner_cost`` say how many padding ids a cut after a sentence or inside one is worth.
    """

    def run(batches):
        enc = encoder(vocabulary)
        sentence_end = np.zeros(enc.tokenizer.get_vocab_size() + 1, bool)
        for mark in SENTENCE_MARKS:
            ids = enc.tokenizer.encode(mark, add_special_tokens=False).ids
            sentence_end[ids[-1]] |= len(ids) == 1
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 32
        # The open sequence: ids, and for each of its pieces (doc_id, start, length, doc_tokens).
        held, pieces = np.zeros(0, np.uint32), np.zeros((0, 4), np.int64)

        def cut(stream, spans, last):
            """Rows of all finished sequences; the unfinished one is held back."""
            nonlocal held, pieces, sequence
            ends, cost = _candidates(
                stream, np.cumsum(spans[:, 2]), sentence_end, capacity, sentence_cost, inner_cost
            )
            chosen = np.array(best_ends(ends, cost, capacity), np.int64)
            if not last:
                chosen = chosen[:-1]
            done = int(chosen[-1]) if len(chosen) else 0
            after = np.cumsum(spans[:, 2])
            marks = np.unique(np.concatenate([[0], after, chosen]))
            begin, length = marks[:-1], np.diff(marks)
            span = np.searchsorted(after, begin, "right")
            rows = np.column_stack([
                spans[span, 0], spans[span, 1] + begin - (after - spans[:, 2])[span], length, spans[span, 3],
            ])
            whole = begin < done
            number = np.searchsorted(chosen, begin[whole], "right")
            first = np.concatenate([[0], chosen])[number]
            raw = pa.py_buffer(np.ascontiguousarray(stream[:done], "<u4"))
            where = pa.py_buffer(np.append(4 * begin[whole], 4 * done).astype(np.int32))
            out = pa.record_batch(
                [*(pa.array(c) for c in rows[whole].T), pa.array(sequence + number), pa.array(begin[whole] - first),
                 pa.Array.from_buffers(pa.binary(), int(whole.sum()), [None, where, raw])],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            sequence += len(chosen)
            held, pieces = stream[done:], rows[~whole]
            return out

        for batch in batches:
            for part in slices(batch, most_bytes=3_000_000):
                ids, sizes = enc.encode(part.column("text"), end_id)
                spans = np.column_stack([part.column("doc_id").to_numpy(), np.zeros_like(sizes), sizes, sizes])
                yield cut(np.concatenate([held, ids]), np.concatenate([pieces, spans]), False)
        if len(held):
            yield cut(held, pieces, True)

    return ids_back(id_and_text(documents).mapInArrow(run, PIECES))


def run_packing(spark: SparkSession, source: str) -> DataFrame:
    """Packs all documents into sequences of 2048 ids; each piece with its ids' checksum."""
    pieces = pack(read_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

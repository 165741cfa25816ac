"""Checks the turns of conversations and repairs their order at the least cost.

Conversations are dealt out by id and sorted by turn, so each runs through one task in order.
A task keeps about a hundred bytes for a turn until its conversation ends, as the result has a
letter for every turn anyway; texts wait in a file once they outgrow memory. The edits come from
:mod:`listinglens.llm.turn_edits`.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.llm.token_ids import slices
from listinglens.llm.turn_edits import cheapest, replay, symbol

HELD_BYTES = 32_000_000
WHITE = "\t\n\x0b\x0c\r "
_LEGAL = {"su", "ua", "au"}
_ROWS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)
_short = lru_cache(100_000)(cheapest)


class Conversation:
    """The turns of one conversation, taken one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols, self.seen = conv_id, [], set()
        self.texts, self.sizes = SpooledTemporaryFile(HELD_BYTES), []
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before = ""

    def take(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1
        written, initial = text.rstrip(WHITE), role[:1]
        raw = role.encode(), text.encode()
        digest = hashlib.md5(b"%d:" % len(raw[0]) + raw[0] + raw[1]).digest()
        blank, repeated = not written, digest in self.seen
        cut = not blank and not repeated and written[-1] not in ".!?"
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut
        self.illegal += bool(self.symbols) and self.before + initial not in _LEGAL
        self.before = initial
        self.symbols.append(symbol(initial, blank or repeated, cut))
        self.sizes.append((len(raw[0]), len(raw[1])))
        self.texts.writelines(raw)

    def row(self) -> tuple:
        turns = "".join(self.symbols)
        cost, audit = (_short if len(turns) <= 64 else cheapest)(turns)
        self.texts.seek(0)
        held = ((self.texts.read(a).decode(), self.texts.read(b).decode()) for a, b in self.sizes)
        digest, between = hashlib.sha256(), ""
        for role, text in replay(audit, held):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        self.texts.close()
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest())


def repair(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other. A turn is ``blank``, else ``duplicate`` if the same role said the same before, else
    ``truncated`` if it ends without a closing mark. ``audit`` has the edits in order, and
    ``repaired_sha256`` is the checksum of the repaired "role:text" lines.

    Turns go by number, missing numbers first, then by role and text. A null role or text is an
    empty one. Turns without a conv_id are one conversation. The ids in ``everyone`` get a row
    even if no turn is left; an empty table gives none besides. Other columns are left out."""
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    if everyone is not None:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(everyone.select(F.col("conv_id").cast("bigint").alias("conv_id"), *none).distinct())

    def table(done):
        columns = list(zip(*done))
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _ROWS.split(", ")])

    def run(batches):
        now, done = None, []
        for batch in batches:
            for part in slices(batch):
                for conv_id, turn, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                    if now is None or conv_id != now.conv_id:
                        if now:
                            done.append(now.row())
                        now = Conversation(conv_id)
                    if role is not None:
                        now.take(turn, role, text)
                if len(done) > 1000:
                    yield table(done)
                    done = []
        if now:
            done.append(now.row())
        if done:
            yield table(done)

    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, _ROWS)

"""Shards a table through fixed virtual slots.

A row's slot depends on its id alone and never changes. A small versioned map says which
shard holds which slot; it starts from the bytes counted per slot, and rebalancing edits
the map instead of dealing the rows out anew. Slots are few thousand at any table size,
so the map is small enough to plan on the driver and to broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.llm.common import read_table, stored
from listinglens.streaming.sources import exists

SLOTS = 4096


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Narrow rows to deal out: id, size in bytes, checksum of the text, virtual slot.
    A null text counts as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """slot -> (bytes, rows); at most one entry for each virtual slot."""
    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    return {r.virtual_slot: (r["size"], r["rows"]) for r in sums.collect()}


def plan(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """slot -> shard with near equal bytes: the largest slot first, each to the emptiest shard."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        size, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (size + sizes[slot], shard))
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """``placed`` edited for new sizes or another number of shards, moving few slots: those
    of shards that are gone, then slots from the fullest shard to the emptiest while that
    narrows their gap and the fullest is over the mean by more than ``tolerance``."""
    kept = {slot: shard for slot, shard in placed.items() if shard < shards and slot in sizes}
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in kept.items():
        members[shard][slot] = sizes[slot]
    load = [sum(m.values()) for m in members]

    def move(slot, to):
        members[to][slot] = sizes[slot]
        load[to] += sizes[slot]

    for slot in sorted(sizes.keys() - kept.keys(), key=lambda s: (-sizes[s], s)):
        move(slot, min(range(shards), key=lambda k: (load[k], k)))
    mean = sum(load) / shards
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        room = load[full] - load[empty]
        fitting = [(-size, slot) for slot, size in members[full].items() if 0 < size < room]
        if load[full] <= (1 + tolerance) * mean or not fitting:
            break
        slot = min(fitting, key=lambda x: (abs(2 * -x[0] - room), x[1]))[1]
        load[full] -= members[full].pop(slot)
        move(slot, empty)
    return {slot: shard for shard, m in enumerate(members) for slot in m}


def next_map(spark: SparkSession, sizes: dict[int, int], shards: int, folder: str) -> tuple[int, dict[int, int]]:
    """(version, slot -> shard): the last map stored under ``folder``, edited for the sizes and
    shards of today and stored as the next version if that changed it. The first is planned anew.
    Every version stays readable; a stopped write leaves no version behind."""
    version, kept = 0, {}
    if exists(spark, folder):
        maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
        version = maps.agg(F.max("version")).first()[0] or 0
        kept = {r.virtual_slot: r.shard for r in maps.where(F.col("version") == version).collect()}
    placed = rebalance(kept, sizes, shards) if kept else plan(sizes, shards)
    if placed != kept:
        version += 1
        rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/version={version}")
    return version, placed


def map_table(spark: SparkSession, placed: dict[int, int], counts: dict[int, int], version: int) -> DataFrame:
    """The stored map: version, slot, shard, and how many rows the shard's earlier slots hold."""
    rows, before = [], {}
    for slot in sorted(placed):
        shard = placed[slot]
        rows.append((version, slot, shard, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + counts[slot]
    return stored(
        spark.createDataFrame(rows, "version int, virtual_slot int, shard int, rows_before bigint"), "slot-map"
    )


def assign(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each row with its shard and its place there, gapless from 0.

    A row's place is the number of rows in the shard's earlier slots, which the map knows,
    plus its rank in its own slot. So a shard is never gathered in one task to number it."""
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(slot_map), "virtual_slot")
        .withColumn("slot", F.col("rows_before") + F.col("rank") - 1)
    )


def shard_documents(documents: DataFrame, shards: int, version: int = 1, maps: str | None = None) -> DataFrame:
    """All documents dealt to ``shards`` shards of near equal bytes. Repeated ids share a
    slot and so a shard; an empty table gives no rows. With a folder ``maps`` the deal goes on
    from the last one stored there, so that few documents move; else it is planned anew."""
    rows = with_slots(documents)
    counted = slot_sizes(rows)
    sizes = {slot: size for slot, (size, _) in counted.items()}
    if maps:
        version, placed = next_map(documents.sparkSession, sizes, shards, maps)
    else:
        placed = plan(sizes, shards)
    return assign(rows, map_table(documents.sparkSession, placed, {s: n for s, (_, n) in counted.items()}, version))


def run_sharding(spark: SparkSession, source: str) -> DataFrame:
    """Deals all documents to 24 shards."""
    placed = shard_documents(read_table(spark, source, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version",
    )

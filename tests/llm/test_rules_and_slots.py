"""Quality rules and sharding against plain Python."""

import re
from collections import Counter

from pyspark.sql import functions as F

from listinglens.llm import rule_ledger, virtual_slots
from listinglens.llm.common import read_table


def _measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 5))
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
    )


def test_measurements(spark, odd, odd_documents):
    for documents in (odd_documents, read_table(spark, odd, "documents")):
        texts = {r.doc_id: r.text for r in documents.collect()}
        rows = rule_ledger.ledger(documents).collect()
        assert len(rows) == documents.count()
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measure(texts[r.doc_id])


def test_policies_and_ablation_agree(spark, odd):
    entries = rule_ledger.ledger(read_table(spark, odd, "documents")).cache()
    kept = rule_ledger.judge(entries, "v2").where("kept").count()
    for row in rule_ledger.ablation(entries, "v2").collect():
        without = sum(1 << rule_ledger.RULE_NAMES.index(r) for r in rule_ledger.POLICIES["v2"] if r != row.rule)
        assert entries.where(f"failures & {without} = 0").count() == kept + row.failed_alone


def test_shards_are_even_and_gapless(spark, odd, odd_documents):
    documents = read_table(spark, odd, "documents")
    rows = virtual_slots.shard_documents(documents, 5).collect()
    shards = [[r for r in rows if r.shard == k] for k in range(5)]
    assert len(rows) == documents.count()
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    sizes = [sum(r["size"] for r in s) for s in shards]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)
    assert virtual_slots.shard_documents(odd_documents, 5).count() == odd_documents.count()


def test_rebalancing_moves_few_slots():
    sizes = {s: 100 + s % 7 for s in range(400)}
    before = virtual_slots.plan(sizes, 8)
    after = virtual_slots.rebalance(before, sizes, 9)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot]
    assert max(load.values()) <= 1.03 * sum(load.values()) / 9
    assert sum(before[s] != after[s] for s in sizes) <= 1.1 * 400 / 9
    assert virtual_slots.rebalance(before, sizes, 8) == before


def test_the_stored_map_is_read_and_edited(spark, out_dir):
    """Made-up texts of equal length: the same table, then half as many again, then one more shard."""
    maps = f"{out_dir}/maps"

    def deal(rows, shards):
        documents = spark.range(rows).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), 50).alias("text"))
        dealt = virtual_slots.shard_documents(documents, shards, maps=maps).collect()
        load = Counter(r.shard for r in dealt)
        assert len(load) == shards and max(load.values()) <= 1.03 * rows / shards
        return {r.version for r in dealt}, {r.doc_id: r.shard for r in dealt}

    first, again = deal(8000, 4), deal(8000, 4)
    assert first == again and first[0] == {1}
    grown = deal(12000, 4)
    assert grown[0] == {2} and sum(grown[1][d] != s for d, s in first[1].items()) < 0.1 * 8000
    wider = deal(12000, 5)
    assert wider[0] == {3} and sum(wider[1][d] != s for d, s in grown[1].items()) < 0.25 * 12000
    assert {r.version for r in spark.read.parquet(maps).select("version").distinct().collect()} == {1, 2, 3}


def test_empty_table(no_documents):
    assert rule_ledger.ledger(no_documents).count() == 0
    assert virtual_slots.shard_documents(no_documents, 4).count() == 0

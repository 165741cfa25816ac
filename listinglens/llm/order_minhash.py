"""Near-duplicate documents by Order MinHash.

Texts are sequences of five-word shingles, repeated ones told apart by their occurrence.
Each of several hash functions samples a text's few smallest shingles and keeps them in
text order; the sample is one key. Two texts share a key where they have the same rare
shingles in the same order, so keys follow edit similarity and not just shared words.

Exact copies are folded first. Texts that share a key meet in a bucket, where short marks
estimate who is close; near pairs go on first, at most a few per text and bucket. Banded
alignment of the shingle sequences then decides, and linked texts form a class. The first few
hash functions join most texts that way. Where a bucket of any function still holds several
classes, all its texts of different classes are compared by their shingles, so estimates save
work but part no class, and texts that are linked already are not linked again.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import id_and_text, ids_back, read_table, stored
from listinglens.llm.token_ids import slices
from listinglens.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
FUNCTIONS = 24  # two texts of similarity 0.8 miss each other in all keys once in 10,000 times
FIRST = 6  # as many of them find most links
SAMPLED = 5
BUCKET = 500
_K = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.uint64(2**64 - 1)

SKETCHES = "doc_id bigint, digest binary, shingles binary, keys array<bigint>, marks binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the labelled shingles of all texts in a row, and how many each text
    has. Case is ignored. A text of one to four words is one shingle; one without, none."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    number = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    blank = xxhash.xxh64_intdigest("")
    word = number[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    word, doc = word[word != blank], doc[word != blank]
    words = np.bincount(doc, minlength=len(texts))
    counts = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    start = np.cumsum(words) - words
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(start, counts)
    end = np.repeat(start + words, counts)
    padded = np.append(word, np.zeros(SHINGLE, np.uint64))
    hashes = np.zeros(len(place), np.uint64)
    for k in range(SHINGLE):
        hashes = _mix(hashes * _K + np.where(place + k < end, padded[place + k], np.uint64(k)))
    hashes = _mix(hashes)
    owner = np.repeat(np.arange(len(texts)), counts).astype(np.uint64)
    order = np.argsort(_mix(hashes + owner * _K), kind="stable")
    run = np.flatnonzero(np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])))[: len(order)]
    occurrence = np.arange(len(order)) - np.repeat(run, np.diff(np.append(run, len(order))))
    again = occurrence > 0
    hashes[order[again]] = _mix(hashes[order[again]] + occurrence[again].astype(np.uint64) * _K)
    return hashes, counts


def order_keys(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, marks) for texts that all have a shingle: ``FUNCTIONS`` keys each, and a byte of
    each function's two smallest hashes, whose agreement grows with similarity."""
    start = np.cumsum(counts) - counts
    bits = np.uint64(max(24, len(hashes).bit_length()))
    below = (np.uint64(1) << bits) - np.uint64(1)
    here = np.arange(len(hashes), dtype=np.uint64)
    keys = np.zeros((len(counts), FUNCTIONS), np.uint64)
    marks = np.zeros((len(counts), FUNCTIONS, 2), np.uint8)
    for f in range(FUNCTIONS):
        rank = (_mix(hashes * np.uint64(2 * f + 1) + np.uint64(f * int(_K) % 2**64)) & ~below) | here
        picked = np.full((len(counts), SAMPLED), len(hashes), np.int64)
        for k in range(min(SAMPLED, int(counts.max()))):
            least = np.minimum.reduceat(rank, start)
            have = counts > k
            at = (least[have] & below).astype(np.int64)
            picked[have, k] = at
            if k < 2:
                marks[have, f, k] = (least[have] >> np.uint64(48)).astype(np.uint8)
            rank[at] = _MOST
        picked.sort(1)
        chosen = np.append(hashes, np.uint64(0))[picked]
        key = np.full(len(counts), f, np.uint64)
        for k in range(SAMPLED):
            key = _mix(key * _K + chosen[:, k])
        keys[:, f] = key
    return keys, marks.reshape(len(counts), -1)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def _digest() -> Column:
    """What tells texts apart: equal texts have the same digest, and null ones that of their id."""
    alone = F.concat(F.lit("no text "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.unhex(F.md5(F.coalesce("text", alone).cast("binary")))


def sketches(documents: DataFrame) -> DataFrame:
    """One row per document: digest of the text, shingle sequence, keys and marks."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, most_bytes=2_000_000):
                hashes, counts = shingles(part.column("text"))
                some = counts > 0
                keys = np.zeros((len(counts), FUNCTIONS), np.uint64)
                marks = np.zeros((len(counts), 2 * FUNCTIONS), np.uint8)
                if some.any():
                    keys[some], marks[some] = order_keys(hashes, counts[some])
                lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(some * FUNCTIONS)).astype(np.int32), pa.array(keys[some].reshape(-1).view(np.int64))
                )
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("digest"),
                     _binary((hashes >> np.uint64(32)).astype("<u4"), 4 * np.cumsum(counts)), lists,
                     _binary(marks, 2 * FUNCTIONS * np.arange(1, len(counts) + 1))],
                    ["doc_id", "digest", "shingles", "keys", "marks"],
                )

    return id_and_text(documents, _digest().alias("digest")).mapInArrow(run, SKETCHES)


def close_pairs(marks: np.ndarray, least: float = 0.5, nearest: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a bucket whose marks agree by ``least`` or more: each row's nearest
    few, and the edges of a maximum spanning tree. These join most classes at little cost;
    :func:`remaining_links` finds what they leave apart."""
    n = len(marks)
    alike = np.zeros((n, n), np.float32)
    for column in marks.T:
        alike += column[:, None] == column
    alike /= marks.shape[1]
    np.fill_diagonal(alike, -1)
    found = {}
    top = np.argpartition(-alike, min(nearest, n - 1) - 1, 1)[:, :nearest]
    for i, j in zip(np.repeat(np.arange(n), top.shape[1]), top.reshape(-1)):
        found[min(i, j), max(i, j)] = alike[i, j]
    best, link, outside = alike[0].copy(), np.zeros(n, np.int64), np.ones(n, bool)
    outside[0] = False
    for _ in range(n - 1):
        j = int(np.argmax(np.where(outside, best, -2)))
        found[min(j, link[j]), max(j, link[j])] = best[j]
        outside[j] = False
        nearer = alike[j] > best
        best[nearer], link[nearer] = alike[j][nearer], j
    kept = [pair for pair, value in found.items() if value >= least]
    return tuple(np.array(kept, np.int64).reshape(-1, 2).T)


def _whole(batches, column: str):
    """The rows of batches sorted by ``column`` as tables that part no value of it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        value = table[column].to_numpy()
        last = int(np.searchsorted(value, value[-1]))
        held = table.slice(last).to_batches()[0]
        if last:
            yield table.slice(0, last)
    if held is not None:
        yield pa.Table.from_batches([held])


def candidates(unique: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of documents that a key shared under one of the ``FIRST``
    functions and their marks call close.

    A bucket over ``BUCKET`` rows is dealt out at random, differently for every hash
    function, and each part gets the bucket's smallest document to tie the parts together;
    so no task gathers a large group. Links that the deal misses are left to
    :func:`remaining_links`."""
    rows = unique.select("doc_id", "marks", F.posexplode(F.slice("keys", 1, FIRST)).alias("function", "key"))
    large = (
        rows.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("leader"))
        .where(F.col("size") > BUCKET).withColumn("parts", F.ceil(F.col("size") / BUCKET).cast("int"))
    )
    large = stored(large, "large-buckets")
    few = large.count() <= 100_000
    dealt = rows.join(F.broadcast(large) if few else large, "key", "left")
    part = F.when(F.col("parts").isNull(), F.array(F.lit(0))).when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("doc_id", "function"), F.col("parts")).cast("int")))
    bucket = dealt.select("doc_id", "marks", "key", F.explode(part).alias("part")).select(
        F.xxhash64("key", "part").alias("bucket"), "doc_id", "marks"
    )

    def run(batches):
        for table in _whole(batches, "bucket"):
            yield pairs(table)

    def pairs(table):
        n = table.num_rows
        bucket, ids = table["bucket"].to_numpy(), table["doc_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[:n]
        sizes = np.diff(np.append(starts, n))
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(n, -1) if n else np.zeros((0, 1))
        two = starts[sizes == 2]
        two = two[(marks[two] == marks[two + 1]).mean(1) >= 0.5] if len(two) else two
        left, right = [two], [two + 1]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            i, j = close_pairs(marks[start:start + size])
            left.append(start + i)
            right.append(start + j)
        a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
        return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    met = bucket.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint")
    return met.where(F.col("a") < F.col("b")).distinct()


def alignment(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared share of two shingle sequences in their best alignment: matches / (all shingles
    - matches). Only a band about the diagonal is searched; leaving it takes more insertions
    than ``least`` allows. Labelled shingles are unique in a text, so the longest common
    subsequence is the longest rising run of matched places."""
    total = len(a) + len(b)
    _, i, j = np.intersect1d(a, b, return_indices=True)
    band = total * (1 - 2 * least / (1 + least)) + 1
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if len(j) and (np.diff(j) < 0).any():
        tails: list[int] = []
        for place in j.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        matched = len(tails)
    else:
        matched = len(j)
    return matched / max(total - matched, 1)


def verified(pairs: DataFrame, unique: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose texts align by ``similarity`` or more."""

    def run(batches):
        for batch in batches:
            keep = [
                alignment(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4"), similarity) >= similarity
                for x, y in zip(batch.column("first"), batch.column("second"))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = unique.select("doc_id", "shingles").join(named, "doc_id", "left_semi")
    first = texts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("first"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("second"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInArrow(run, "a bigint, b bigint")


def joining_links(texts: list[np.ndarray], classes: np.ndarray, least: float = SIMILARITY) -> list[tuple[int, int]]:
    """Index pairs that align by ``least`` or more and join all classes that such pairs join.

    Two texts can't align better than their shared shingles allow. Those are counted for all
    pairs at once, and only pairs that can reach ``least`` are aligned."""
    n, size = len(texts), np.array([len(t) for t in texts])
    _, shingle, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    common = times[shingle] > 1
    owner, shingle = np.repeat(np.arange(n), size)[common], (np.cumsum(times > 1) - 1)[shingle[common]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    distinct = int(shingle[-1]) + 1 if len(shingle) else 0
    width = min(distinct, 1 + 4_000_000 // n)
    shared = np.zeros((n, n), np.float32)
    for low in range(0, distinct, width or 1):
        here = slice(*np.searchsorted(shingle, [low, low + width]))
        has = np.zeros((n, width), np.float32)
        has[owner[here], shingle[here] - low] = 1
        shared += has @ has.T
    shared = shared.astype(np.float64)
    close = shared / np.maximum(size[:, None] + size - shared, 1) >= least
    close &= classes[:, None] != classes
    classes, found = classes.copy(), []
    for i, j in np.argwhere(np.triu(close, 1)).tolist():
        if classes[i] != classes[j] and alignment(texts[i], texts[j], least) >= least:
            found.append((i, j))
            classes[classes == classes[j]] = classes[i]
    return found


def remaining_links(unique: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of the given ``classes`` (node, label) that belong together, as two of their
    texts share a key and align by ``similarity`` or more. A text without a class is one itself.

    Only buckets with several classes are searched, and only one of those with the same
    rows. A bucket over ``BUCKET`` rows is cut into parts, its largest class apart from the
    other rows, and every two parts meet in a task of their own, except two of the largest
    class. So no pair of different classes is left out, and a large class with a few
    strangers costs about as many rows as it has."""
    label = classes.select(F.col("node").alias("doc_id"), F.col("label").alias("class"))
    rows = unique.select("doc_id", "keys").join(label, "doc_id", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class"), F.explode("keys").alias("key")
    )
    several = rows.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    several = stored(several.select("key"), "mixed-keys")
    rows = stored(rows.join(F.broadcast(several) if several.count() <= 100_000 else several, "key", "left_semi"), "mixed-buckets")
    buckets = (
        rows.groupBy("key", "class").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
        .groupBy("key").agg(F.sum("rows").alias("size"), F.max(F.struct("rows", "class")).alias("main"), F.bit_xor("members").alias("members"))
        .groupBy("members", "size").agg(F.min(F.struct("key", "main")).alias("one"))
        .select("one.key", "size", F.col("one.main.class").alias("main"),
                F.ceil(F.col("one.main.rows") / BUCKET).cast("int").alias("main_parts"),
                F.ceil((F.col("size") - F.col("one.main.rows")) / BUCKET).cast("int").alias("other_parts"))
    )
    buckets = stored(buckets, "mixed-sizes")
    met = rows.join(F.broadcast(buckets) if buckets.count() <= 100_000 else buckets, "key")
    in_main = F.col("class") == F.col("main")
    met = met.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.when(in_main, F.col("main_parts")).otherwise(F.col("other_parts"))).cast("int"))
    others = F.sequence(F.lit(0), F.col("other_parts") - 1)
    tasks = F.when(F.col("size") <= BUCKET, F.array(F.xxhash64("key"))).when(
        in_main, F.transform(others, lambda i: F.xxhash64("key", i, -1 - F.col("part")))
    ).otherwise(F.concat(
        F.transform(F.sequence(F.lit(1), F.col("main_parts")), lambda j: F.xxhash64("key", "part", -j)),
        F.transform(others, lambda i: F.xxhash64("key", F.least("part", i), F.greatest("part", i))),
    ))

    def run(batches):
        for table in _whole(batches, "task"):
            task, classes = table["task"].to_numpy(), table["class"].to_numpy()
            cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
            links = []
            for start, end in zip(cuts.tolist(), np.append(cuts[1:], len(task)).tolist()):
                if (classes[start:end] != classes[start]).any():
                    texts = [np.frombuffer(x.as_py(), "<u4") for x in table["shingles"].slice(start, end - start)]
                    links += [(start + i, start + j) for i, j in joining_links(texts, classes[start:end], similarity)]
            a, b = classes[np.array(links, np.int64).reshape(-1, 2).T]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return (
        met.select("doc_id", "class", F.explode(tasks).alias("task")).join(unique.select("doc_id", "shingles"), "doc_id")
        .select("task", "class", "shingles").repartition("task").sortWithinPartitions("task")
        .mapInArrow(run, "a bigint, b bigint").distinct()
    )


def _text_classes(documents: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """(doc_id, digest) of every row, and (digest, doc_id, class) of every distinct text with
    its smallest doc_id. Texts go by the number of one of their rows, as ids may repeat."""
    table = stored(sketches(documents).withColumn("number", F.monotonically_increasing_id()), "order-minhash")
    first = table.groupBy("digest").agg(F.min("number").alias("number"), F.min("doc_id").alias("doc_id"))
    unique = table.join(first.select("number"), "number", "left_semi").select(
        F.col("number").alias("doc_id"), "shingles", "keys", "marks"
    )
    links = stored(verified(candidates(unique), unique, similarity), "near-links")
    classes = connected_components(links, "a", "b", lambda c: c)
    more = stored(remaining_links(unique, classes, similarity), "remaining-links")
    merged = connected_components(more, "a", "b", lambda c: c)
    texts = (
        first.join(classes.withColumnRenamed("node", "number"), "number", "left")
        .select("digest", "doc_id", F.coalesce("label", "number").alias("node"))
        .join(merged, "node", "left").select("digest", "doc_id", F.coalesce("label", "node").alias("class"))
    )
    return table.select("doc_id", "digest"), stored(texts, "text-classes")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of every row: documents joined by a chain of similar texts share a
    class, named by its smallest doc_id.

    Equal texts are always one class, empty ones too; texts of white space alone are alike
    only if equal. A null text is like no other. Texts under five words are compared as one
    shingle, and texts of any length whole. Different texts with the same doc_id are classed each
    by itself; where that id is the smallest of several classes, they have the same name. Rows
    without an id take part, but give no name: a class of such rows alone has a null class_id. An
    empty table gives no rows, and other columns are left out."""
    copies, texts = _text_classes(documents, similarity)
    names = ids_back(texts).groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return ids_back(copies.join(texts.select("digest", "class").join(names, "class"), "digest").select("doc_id", "class_id"))


def deduplicate(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate class, all columns kept.
    Different texts with the same id are different documents. Rows without an id can't be
    told apart and all stay."""
    named = documents.where(F.col("doc_id").isNotNull())
    _, texts = _text_classes(named)
    keep = texts.groupBy("class").agg(F.min(F.struct("doc_id", "digest")).alias("kept")).select(
        F.col("kept.doc_id").alias("__id"), F.col("kept.digest").alias("__digest")
    )
    rows = named.select("*", F.col("doc_id").cast("bigint").alias("__id"), _digest().alias("__digest"))
    one = rows.join(keep, ["__id", "__digest"], "left_semi").dropDuplicates(["__id", "__digest"]).select(documents.columns)
    return one.unionByName(documents.where(F.col("doc_id").isNull()))


def run_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, source, "documents"))

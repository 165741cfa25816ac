"""Near-duplicates, nearest neighbours and n-gram scores against brute force."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from listinglens.llm import order_minhash, srs_search, trie_scores
from listinglens.llm.common import fold, read_table
from listinglens.llm.elias_fano import EliasFano, Trie


def _classes(texts):
    """Smallest id of each document's group under shingle overlap of 0.8 or more."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and (texts[i] == texts[j] is not None or len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j]))):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i in texts}


def test_near_duplicate_classes(spark, odd, odd_documents):
    for documents in (read_table(spark, odd, "documents").where("doc_id < 500"), odd_documents.where("doc_id is not null")):
        found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(documents).collect()}
        assert found == _classes({r.doc_id: r.text for r in documents.collect()})


def test_rows_without_an_id(spark):
    words = "one two three four five six"
    rows = [(None, words), (7, words), (5, words.upper()), (None, "a b c d e"), (None, None), (None, None)]
    found = order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, found)) == {(None, 5): 1, (7, 5): 1, (5, 5): 1, (None, None): 3}


def test_large_group_is_split_and_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BUCKET", 20)
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") * rng.randint(1, 6) + str(i) for i in range(120)]
    rows = []
    for i in range(150):  # made up: copies with one word changed
        words = list(base)
        words[rng.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.class_id for r in order_minhash.near_duplicates(table).collect()} == {0}


def test_copies_close_to_a_middle_document_only(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BUCKET", 20)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    rows = [(150, " ".join(base))]
    for i in [*range(150), *range(151, 300)]:  # made up: 0.84 like the original, 0.7 like each other
        words = list(base)
        for k in range(7):
            words[rng.randrange(5, 50) + 55 * k] = f"new{i}-{k}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.class_id for r in order_minhash.near_duplicates(table).collect()} == {0}


def test_pages_of_one_template_join_by_any_close_pair(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(150):  # made up: most pairs are just under 0.8, a few over it
        words = list(base)
        for k in range(rng.choice([4, 5, 6])):
            words[rng.randrange(5, 395)] = f"new{i}-{k}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(table).collect()}
    assert found == _classes(dict(rows))


def test_close_texts_whose_estimate_is_low(spark):
    rows = []
    for seed in (2598, 3025):  # made up: pairs of similarity 0.82 whose marks agree in fewer than half
        rng = random.Random(seed)
        base = [f"w{rng.randrange(10**6)}" for _ in range(404)]
        other = list(base)
        for k in range(8):
            other[10 + 45 * k + rng.randrange(30)] = f"new{k}"
        rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(other))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in order_minhash.near_duplicates(table).collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_deduplicate_keeps_one_of_each(odd_documents, no_documents):
    kept = order_minhash.deduplicate(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 5, 7, 8, 9, 10]
    assert order_minhash.deduplicate(no_documents).count() == 0


def test_texts_with_the_same_id_are_kept_apart(spark):
    rows = [(1, "one two three four five six"), (1, "a b c d e f g"), (2, "a b c d e f g"), (3, "one two three four five six")]
    kept = order_minhash.deduplicate(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:2])


def test_nearest_neighbours(spark, odd):
    vectors = srs_search.usable(read_table(spark, odd, "embeddings"), "vec_id", "embedding")
    table = vectors.dropDuplicates(["vec_id"]).toPandas()
    ids, matrix = table.vec_id.to_numpy(), np.array(table.vector.tolist())
    found = {}
    for r in srs_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10, block_rows=100).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query, best in found.items():
        scores = matrix @ matrix[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        hits += len({v for v, _ in best.values()} & set(ids[order].tolist()))
        assert all(abs(s - scores[ids == v][0]) < 1e-9 for v, s in best.values())
    assert hits >= 0.9 * 10 * len(found) and len(found) == sum(ids % 20 == 0)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [float("inf"), 0.0]), (7, [0.5, 0.5])]
    vectors = srs_search.usable(spark.createDataFrame(rows, "vec_id bigint, v array<double>"), "vec_id", "v")
    found = srs_search.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 7, 0.5)]
    assert srs_search.nearest(vectors.where("false"), vectors).count() == 0


def test_equal_vectors_come_by_id(spark):
    """Made up: a vector held by most rows, so that more than k neighbours tie."""
    rows = [(i, [1.0, 0.0] if i % 3 else [0.9, 0.1 + i]) for i in range(1, 400)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = srs_search.nearest(vectors, vectors.where("vec_id = 2"), 5, block_rows=10_000).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 4, 5, 7, 8]


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for top in (1, 100, 2**40, 2**64):
        values = np.sort(rng.integers(0, top, 5000, dtype=np.uint64, endpoint=False))
        packed = EliasFano.of(values, top)
        for a, b in [(0, 5000), (0, 0), (1023, 1025), (4999, 5000), *np.sort(rng.integers(0, 5001, (50, 2)), 1)]:
            assert (packed.read(a, b) == values[a:b]).all()
    assert len(EliasFano.of(np.zeros(0, np.uint64), 10).read(0, 0)) == 0


def test_lookups_read_only_their_context(monkeypatch):
    """A trie of 3,000 words with up to 40 successors each, against a dictionary."""
    rng = np.random.default_rng(3)
    pairs = np.unique(np.stack([rng.integers(0, 3000, 60_000), rng.integers(0, 2**32, 60_000) % 500], 1), axis=0)
    words = np.arange(3000, dtype=np.uint64) * np.uint64(7)
    trie = Trie.build([words, pairs[:, 1]], [np.zeros(3000, np.int64), pairs[:, 0]], [[np.zeros(3000)], [np.zeros(len(pairs))]])
    number = {tuple(p): i for i, p in enumerate(pairs.tolist())}
    read, decoded = EliasFano.read, []
    monkeypatch.setattr(EliasFano, "read", lambda self, a, b: decoded.append(b - a) or read(self, a, b))
    for parents in ([5], [5, 2990], list(range(3000)), [-1, 7, 7]):
        parent, ids = np.repeat(parents, 500), np.tile(np.arange(500), len(parents))
        decoded.clear()
        found = trie.successors(1, parent, ids)
        assert found.tolist() == [number.get((p, i), -1) for p, i in zip(parent.tolist(), ids.tolist())]
        assert sum(decoded) < 60 * len(parents) + 3000
    assert trie.successors(0, np.zeros(3, np.int64), np.array([0, 1, 7])).tolist() == [0, -1, 1]


def test_scores_follow_the_formula(spark, odd, odd_documents):
    for documents in (read_table(spark, odd, "documents").where("doc_id < 150"), odd_documents.where("doc_id is not null").distinct()):
        held_out = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in documents.collect()}
        lower = {c: c + 32 for c in range(65, 91)}
        texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)) + ["\n"] for r in documents.collect()}
        one, two, three = Counter(), Counter(), Counter()
        for i, words in texts.items():
            if not held_out[i]:
                path = [" ", " ", *words]
                one.update(words)
                two.update(zip(path[1:], words))
                three.update(zip(path, path[1:], words))
        starts = sum(not h for h in held_out.values())
        one[" "], two[" ", " "] = starts, starts
        known = sum(one.values()) - starts
        total = known + len(one) - 1 + 1
        a, b, c = trie_scores.TRIGRAM, trie_scores.BIGRAM, trie_scores.SMOOTHING
        for r in trie_scores.score(documents, fold(F.col("doc_id"), 7) != 2).collect():
            words = texts[r.doc_id]
            base = sum(math.log10((one[w] + 1) / total) for w in words)
            model = sum(
                math.log10((a * three[u, v, w] + b * two[v, w] + c * (one[w] + 1) / total) / (a * two[u, v] + b * one[v] + c))
                for u, v, w in zip([" ", " ", *words], [" ", *words], words)
            )
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(one[w] > 0 for w in words), known)
            assert abs(r.base_score - base) < 1e-6 * abs(base) and abs(r.score - model) < 1e-3 * len(words)


def test_scores_of_no_documents_and_rows_without_an_id(spark, no_documents):
    assert trie_scores.score(no_documents, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b c")], "doc_id bigint, text string")
    assert {r.doc_id: r.n_tokens for r in trie_scores.score(rows, F.lit(True)).collect()} == {None: 4, 1: 4}

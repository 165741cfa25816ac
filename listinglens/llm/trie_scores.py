"""Scores documents with a trigram model kept in Elias-Fano tries.

The probability of a word w after the words u, v mixes three counts from the training
documents:

    A c(u v w) + B c(v w) + C (c(w) + 1)
    ------------------------------------
    A c(u v)   + B c(v)   + C (N + V + 1)

which sums to one over all known words and one unknown. The numerator needs only n-grams
that end in w, and the denominator only those that end in v. So all n-grams are dealt out
by their last word, once: a shard counts its training n-grams, builds its trie and scores
its share of every document, and the shares are added up by document.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import fold, id_and_text, ids_back, read_table, stored
from listinglens.llm.elias_fano import Trie
from listinglens.llm.token_ids import slices

TRIGRAM, BIGRAM, SMOOTHING = 100.0, 0.5, 300.0  # A, B and C (N + V + 1)
START, END = np.uint64(1), np.uint64(2)
SHARD_BYTES = 3_000_000  # of text; about half a million tokens, which a task holds several times over
TASK_SHARDS = 64
ADDED_ROWS = 1_000_000
_FIELDS = (("word", "<u8"), ("one", "<u4"), ("two", "<u4"), ("doc", "<u4"))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of all tokens in a row, tokens of each text). Tokens are runs without
    ASCII white space, A-Z lower-cased, and an end for every text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    number = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    blank = np.fromiter((not x for x in names), bool, len(names))
    index = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    keep = ~blank[index]
    sizes = np.bincount(doc[keep], minlength=len(texts))
    return np.insert(number[index[keep]], np.cumsum(sizes), END), sizes + 1


def vocabulary(documents: DataFrame, training: Column) -> DataFrame:
    """(word, count) over the training documents, words as hashes."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                word, count = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.record_batch([word.view(np.int64), count], ["word", "count"])

    rows = documents.where(training).select("text").mapInArrow(run, "word bigint, count bigint")
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def _dealt(documents: DataFrame, training: Column, shards: int, frequent: np.ndarray) -> DataFrame:
    """The tokens of all documents with their two words of context, packed into one row for
    each run of documents and shard. A frequent word is spread over the shards by the word
    before it, so no shard gathers it."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                word, sizes = tokens(part.column("text"))
                doc = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
                first = np.cumsum(sizes) - sizes
                one = np.roll(word, 1)
                one[first] = START
                two = np.roll(one, 1)
                two[first] = START
                train = part.column("training").to_numpy(zero_copy_only=False)
                shard = (word >> np.uint64(20)) % np.uint64(shards)
                spread = np.isin(word, frequent)
                shard[spread] = ((word[spread] ^ one[spread]) >> np.uint64(20)) % np.uint64(shards)
                one, two = one.astype(np.uint32), two.astype(np.uint32)
                order = np.lexsort((one, word, shard))
                shard = shard[order]
                columns = (word[order], one[order], two[order], doc[order])
                ids = part.column("doc_id").to_numpy()
                cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
                rows = []
                for a, b in zip(cuts, np.append(cuts[1:], len(shard))):
                    held, local = np.unique(columns[3][a:b], return_inverse=True)
                    data = [c[a:b].astype(t) for c, (_, t) in zip(columns[:3], _FIELDS)] + [local.astype("<u4")]
                    raw = b"".join(x.tobytes() for x in data)
                    rows.append((int(shard[a]), ids[held], train[held], b - a, pa.compress(raw, "zstd", asbytes=True)))
                number, docs, flags, count, packed = zip(*rows)
                yield pa.record_batch(
                    [pa.array(number, pa.int32()), pa.array(docs, pa.list_(pa.int64())), pa.array(flags, pa.list_(pa.bool_())),
                     pa.array(count, pa.int64()), pa.array(packed, pa.binary())],
                    ["shard", "docs", "training", "count", "packed"],
                )

    rows = id_and_text(documents, F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(run, "shard int, docs array<bigint>, training array<boolean>, count bigint, packed binary")


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns change."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def shard_trie(word, one, two, counts_of: dict[int, int], total: float, weights) -> tuple[Trie, np.ndarray]:
    """The trie of a shard's training n-grams, sorted by (word, one, two), and the words'
    counts. ``counts_of`` has the whole counts of words spread over several shards.

    A node's first value is log10 of the numerator that its path gives; on the first two
    levels the second is log10 of the denominator after a context that ends in the path."""
    trigram, bigram, unit = weights
    w, v, u = _runs(word), _runs(word, one), _runs(word, one, two)
    size = [np.diff(np.append(x, len(word))) for x in (w, v, u)]
    size[0] = np.array([counts_of.get(int(x), int(n)) for x, n in zip(word[w], size[0])] if counts_of else size[0])
    up1, up2 = np.searchsorted(w, v, "right") - 1, np.searchsorted(v, u, "right") - 1
    top = unit * (size[0] + 1.0)
    middle = top[up1] + bigram * size[1]
    ids, parents = [word[w], one[v], two[u]], [np.zeros(len(w), np.int64), up1, up2]
    numerators = [top, middle, middle[up2] + trigram * size[2]]
    below = unit * total + bigram * size[0]
    denominators = [below, below[up1] + trigram * size[1]]
    values = [[np.log10(x) for x in pair] for pair in zip(numerators, denominators)] + [[np.log10(numerators[2])]]
    return Trie.build(ids, parents, values), size[0]


def _added(shares: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row a document, the other columns added up."""
    docs = np.concatenate([s.column("doc_id") for s in shares])
    order = np.argsort(docs, kind="stable")
    first = _runs(docs[order])
    sums = [np.add.reduceat(np.concatenate([s.column(k) for s in shares])[order], first) for k in range(1, 5)]
    return pa.record_batch([docs[order][first], *sums], shares[0].schema.names)


def score(
    documents: DataFrame, training: Column, trigram: float = TRIGRAM, bigram: float = BIGRAM, smoothing: float = SMOOTHING
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``score`` is the model's log10 probability of the whole text and ``base_score`` that of
    add-one word counts. The model learns from the rows for which ``training`` holds; none
    may. A null text is an empty one, which has only its end. Rows with the same doc_id count
    as one document, those without an id too. Texts are scored whole whatever their length, an
    empty table gives no rows, and other columns are left out. Contexts are told apart by 32-bit hashes, words by 64 bits."""
    known = stored(vocabulary(documents, training), "words")
    learnt, distinct = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total = learnt + distinct + 1
    size, starts = documents.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.when(training, 1))
    ).first()
    shards = max(32, -(-size // SHARD_BYTES))
    often = {
        int(np.int64(r.word).view(np.uint64)): r["count"]
        for r in known.where(F.col("count") > max(1000, learnt // (4 * shards))).collect()
    }  # fewer than 4 x shards words can be that frequent
    weights = (trigram, bigram, smoothing / total)
    frequent = np.array(sorted(often), np.uint64)

    def partial(rows: list[dict]) -> pa.RecordBatch:
        """Every document's share of one shard."""
        parts, docs, flags, base = [], [], [], 0
        for r in rows:
            raw = pa.decompress(r["packed"], 20 * r["count"], "zstd", asbytes=True)
            cut, columns = 0, []
            for _, kind in _FIELDS:
                columns.append(np.frombuffer(raw, kind, r["count"], cut))
                cut += columns[-1].nbytes
            parts.append([*columns[:3], columns[3].astype(np.int64) + base])
            docs.append(r["docs"])
            flags.append(r["training"])
            base += len(r["docs"])
        word, one, two, doc = (np.concatenate(c) for c in zip(*parts))
        docs, flags = np.concatenate(docs), np.concatenate(flags).astype(bool)
        order = np.lexsort((two, one, word))
        word, one, two, doc = word[order], one[order], two[order], doc[order]
        learn = flags[doc]
        with tempfile.TemporaryDirectory() as folder:
            built, counts = shard_trie(word[learn], one[learn], two[learn], often, total, weights)
            built.save(folder)
            trie = Trie.open(folder, 3)
            at = _runs(word, one, two)  # each distinct n-gram is looked up once
            times = np.diff(np.append(at, len(word)))
            first = trie.successors(0, np.zeros(len(at), np.int64), word[at])
            second = trie.successors(1, first, one[at])
            third = trie.successors(2, second, two[at])
            above = np.full(len(at), np.log10(weights[2]))
            below = np.full(len(at), np.log10(smoothing))
            for depth, node in enumerate((first, second, third)):
                above[node >= 0] = trie.value(depth, node[node >= 0])
            for depth, node in enumerate((first, second)):
                below[node >= 0] = trie.value(depth, node[node >= 0], 1)
            del trie
        seen = np.where(first >= 0, counts[first] if len(counts) else 0, 0)
        below[word[at] == END] = 0
        each = [np.repeat(x, times) for x in (above - below, np.log10(seen + 1.0), seen > 0)]
        sums = [np.bincount(doc, x, len(docs)) for x in each]
        return pa.record_batch(
            [docs, np.bincount(doc, minlength=len(docs)), sums[2].astype(np.int64), sums[1], sums[0]],
            ["doc_id", "n_tokens", "n_known", "base", "model"],
        )

    def run(batches):
        """The shares of all shards of a task, added up by document before they leave it."""
        open_, rows = [], 0
        for share in shares(batches):
            open_.append(share)
            rows += share.num_rows
            if rows > ADDED_ROWS:
                open_ = [_added(open_)]
                rows = open_[0].num_rows
                if 2 * rows > ADDED_ROWS:
                    yield open_.pop()
                    rows = 0
        if open_:
            yield _added(open_)

    def shares(batches):
        shard, held = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if held and row["shard"].as_py() != shard:
                    yield partial(held)
                    held = []
                shard = row["shard"].as_py()
                held.append({
                    "packed": row["packed"].as_py(), "count": row["count"].as_py(),
                    "docs": row["docs"].values.to_numpy(), "training": row["training"].values.to_numpy(zero_copy_only=False),
                })
        if held:
            yield partial(held)

    tasks = max(32, -(-shards // TASK_SHARDS))
    parts = (
        _dealt(documents, training, shards, frequent)
        .repartition(tasks, "shard").sortWithinPartitions("shard")
        .mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, base double, model double")
    )
    opening = float(np.log10((trigram + bigram) * starts + smoothing))
    return ids_back(parts).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(learnt).cast("bigint").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * float(np.log10(total))).alias("base_score"),
        (F.sum("model") - opening).alias("score"),
    )


def run_text_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores all documents with a model of six sevenths of them."""
    documents = read_table(spark, source, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = score(documents, ~held_out)
    return scores.select(
        "doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

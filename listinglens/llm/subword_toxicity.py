"""Toxicity by bags of subwords.

A word's vector is the mean of its character n-grams' vectors, a passage's vector the mean
of its words', and a linear softmax tells toxic from clean; vectors and softmax are
trained together. A misspelt insult shares most n-grams with the known one and so lands
near it. Insults are few words in a long text, so a document is as toxic as its worst
passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import fold, labelled_sample, read_table
from listinglens.llm.token_ids import text_column

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 12


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word): the hashed character n-grams of every word, between < and >, and
    which word each belongs to. Every word has at least itself as one."""
    marked = pc.binary_join_element_wise("<", words, ">", "").cast(pa.binary())
    sizes = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(marked.to_pylist()) + bytes(max(GRAMS)), np.uint8).astype(np.uint32)
    n = int(sizes.sum())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    buckets, owners = [], []
    rolling = np.zeros(n, np.uint32)
    for k in range(max(GRAMS)):
        rolling = (rolling ^ data[k:k + n]) * np.uint32(0x01000193) + np.uint32(k)
        if k + 1 in GRAMS:
            fits = left > k
            mixed = rolling[fits]
            buckets.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))
            owners.append(owner[fits])
    short = np.flatnonzero(sizes < min(GRAMS))
    return np.concatenate([*buckets, np.zeros(len(short), np.uint32)]).astype(np.int64), np.concatenate([*owners, short])


@dataclass
class Bags:
    """Texts as passages of distinct words' numbers."""

    words: pa.Array
    word: np.ndarray  # the number of each running word
    passage: np.ndarray  # its passage
    size: np.ndarray  # words of each passage
    first: np.ndarray  # where each text's passages begin, one more than texts


def bags(texts: pa.Array) -> Bags:
    """Cut texts into passages of ``PASSAGE_WORDS`` lower-case words, overlapping none; a
    text without words has one empty passage."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    passage = np.repeat(first[:-1], counts) + place // PASSAGE_WORDS
    return Bags(
        coded.dictionary, coded.indices.to_numpy().astype(np.int64), passage,
        np.maximum(np.bincount(passage, minlength=int(first[-1])), 1), first,
    )


def _means(values: np.ndarray, owner: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.bincount(owner, values, len(size)) / size


def _sums(values: np.ndarray, index: np.ndarray, owner: np.ndarray, owners: int, at_once: int = 1 << 20) -> np.ndarray:
    """``values[index]`` added up by ``owner``, some at a time to spare memory."""
    total = np.zeros(owners)
    for i in range(0, len(index), at_once):
        total += np.bincount(owner[i:i + at_once], values[index[i:i + at_once]], owners)
    return total


@dataclass
class ToxicityModel:
    """What scoring needs of the trained vectors: as the softmax is linear, each n-gram's
    share in "toxic minus clean" is one number."""

    pull: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that a text's worst passage is toxic."""
        b = bags(texts)
        gram, owner = subwords(b.words)
        word = _means(self.pull[gram], owner, np.maximum(np.bincount(owner, minlength=len(b.words)), 1))
        passage = _means(word[b.word], b.passage, b.size) + self.bias
        return 0.5 * (1 + np.tanh(0.5 * np.maximum.reduceat(passage, b.first[:-1])))


def fit(
    sample: pd.DataFrame, width: int = 6, rounds: int = 30, least_texts: int = 20, shrink: float = 3.0, seed: int = 7
) -> ToxicityModel:
    """Train on (text, label 0 or 1) rows, 1 for toxic. Each round the label pulls on a
    text's passages by how toxic they look, ever more on the worst one alone. N-grams of
    fewer than ``least_texts`` texts keep a zero vector and the others shrink, or the model
    would learn single texts by heart. Without both labels nothing is called toxic."""
    labels = sample.label.to_numpy(np.float64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -4.0)
    b = bags(pa.array(sample.text, pa.string()))
    count = np.diff(b.first)
    text = np.searchsorted(b.first, b.passage, "right") - 1
    texts_of = np.bincount(np.unique(text * len(b.words) + b.word) % len(b.words), minlength=len(b.words))
    del text

    def parts():
        """The n-grams of some words at a time, as those of all words are many."""
        for i in range(0, len(b.words), 20_000):
            gram, owner = subwords(b.words[i:i + 20_000])
            yield gram, owner + i

    grams, texts = np.zeros(len(b.words), np.int64), np.zeros(BUCKETS)
    for gram, owner in parts():
        grams += np.bincount(owner, minlength=len(b.words))
        texts += np.bincount(gram, texts_of[owner], BUCKETS)
    grams, known = np.maximum(grams, 1), texts >= least_texts
    kept = [(gram[known[gram]].astype(np.int32), owner[known[gram]].astype(np.int32)) for gram, owner in parts()]
    gram, owner = (np.concatenate(x) for x in zip(*kept))
    del kept
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, width))
    vectors[known] = rng.normal(0, 0.1, (int(known.sum()), width))
    softmax, bias = rng.normal(0, 1, (2, width)), np.array([1.0, -1.0])
    scale = [np.zeros_like(vectors), np.zeros_like(softmax), np.zeros_like(bias)]
    for step in range(rounds):
        word = np.column_stack([_sums(v, gram, owner, len(grams)) / grams for v in vectors.T])
        passage = np.column_stack([_means(v[b.word], b.passage, b.size) for v in word.T])
        margin = passage @ (softmax[1] - softmax[0]) + bias[1] - bias[0]
        sharp = 1.0 + step / 4
        raised = np.exp(sharp * (margin - np.repeat(np.maximum.reduceat(margin, b.first[:-1]), count)))
        part = raised / np.repeat(np.add.reduceat(raised, b.first[:-1]), count)
        toxic = 0.5 * (1 + np.tanh(0.5 * np.add.reduceat(part * margin, b.first[:-1])))
        error = np.repeat((toxic - labels) * balance, count) * part
        by_class = np.column_stack([-error, error])
        up = (by_class @ softmax) / b.size[:, None]
        words = np.column_stack([np.bincount(b.word, u[b.passage], len(b.words)) for u in up.T]) / grams[:, None]
        moves = [
            np.column_stack([_sums(u, owner, gram, BUCKETS) for u in words.T]),
            by_class.T @ passage, by_class.sum(0),
        ]
        moves[0] += shrink * vectors / BUCKETS
        for value, move, seen, rate in zip((vectors, softmax, bias), moves, scale, (0.3, 0.1, 0.1)):
            seen += move**2
            value -= rate * move / (np.sqrt(seen) + 1e-7)
    return ToxicityModel(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))


def scorer(model: ToxicityModel):
    """A UDF of a text column: the score of every text, whole and by itself. Null and empty
    texts get one common score."""
    return text_column(lambda text: pa.array(model.score(text)), "double", most_bytes=2_000_000)


def train(documents: DataFrame, labels: DataFrame, rows: int = 1500, folds: int = 5) -> ToxicityModel:
    """Fit ``labels.toxic`` on at most ``rows`` documents of each label, none of fold 0."""
    known = labels.where(fold(F.col("doc_id"), folds) != 0)
    return fit(labelled_sample(documents, known, "toxic", rows))


def run_toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity scores of all documents; a document counts as toxic from 0.5 on."""
    documents = read_table(spark, source, "documents")
    model = train(documents, read_table(spark, source, "labels"))
    scored = documents.select("doc_id", scorer(model)("text").alias("score"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

"""Finds personal data with exact patterns and a skip-chain conditional random field.

Patterns find what is written by the book. The same number or address often comes again in
the same text in another form: without its country code, with dots for blanks, with its at
sign spelt out. The field labels every loose mention of a document at once. Neighbouring
mentions share a potential, and so do distant ones with the same digits or the same name,
through a common node that holds the label of what they all refer to. Loopy message passing
carries a label from mentions that fit a pattern to those that don't.

The field learns from the patterns alone: half of the mentions that fit one hide it, and
their label has to be told from their form, their neighbours and their other occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import id_and_text, ids_back, read_table
from listinglens.llm.personal_spans import ANY, FEATURES, KINDS, Mention, exact_spans, mentions
from listinglens.llm.token_ids import slices

LABELS = len(KINDS) + 1  # the last one: no personal data
NONE = LABELS - 1
EVIDENCE = 12.0  # what fitting a pattern adds to a label
_SPAN = "struct<kind:string,start:bigint,end:bigint>"
_ROWS = f"doc_id bigint, exact array<{_SPAN}>, spans array<{_SPAN}>"


@dataclass
class Field:
    """Log potentials: of a mention's features, of neighbours' label pairs, and for the same
    label in mentions with the same key and with the same part."""

    node: np.ndarray
    chain: np.ndarray
    same: np.ndarray

    @classmethod
    def start(cls) -> "Field":
        return cls(np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), np.array([5.0, 5.0]))


@dataclass
class Graph:
    """The mentions of many documents, and after them one node for every shared key or part.

    ``kind`` says what an edge is: 0 neighbours, 1 a key's node, 2 a part's node."""

    features: np.ndarray
    fits: np.ndarray
    nodes: int
    a: np.ndarray
    b: np.ndarray
    kind: np.ndarray


def graph(documents: list[list[Mention]]) -> Graph:
    features = np.array([m.features for d in documents for m in d], np.int64).reshape(-1, 5)
    fits = np.array([m.kind for d in documents for m in d], np.int64)
    nodes, first, edges = len(fits), 0, []
    for d in documents:
        edges += [(i, i + 1, 0) for i in range(first, first + len(d) - 1)]
        for kind in (1, 2):
            met: dict[str, list[int]] = {}
            for i, m in enumerate(d, first):
                met.setdefault(m.key if kind == 1 else m.part, []).append(i)
            for group in met.values():
                if len(group) > 1:
                    edges += [(i, nodes, kind) for i in group]
                    nodes += 1
        first += len(d)
    a, b, kind = np.array(edges, np.int64).reshape(-1, 3).T
    return Graph(features, fits, nodes, a, b, kind)


def _normal(x: np.ndarray, axis) -> np.ndarray:
    """Log values moved so that they add up to one over ``axis``."""
    x = x - x.max(axis, keepdims=True)
    return x - np.log(np.exp(x).sum(axis, keepdims=True))


def marginals(field: Field, g: Graph, fits: np.ndarray, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(of nodes, of edges): label probabilities after ``passes`` rounds of messages along all
    edges at once. ``fits`` is the pattern that a mention shows, -1 for none. Exact where a
    document's edges form a tree that many steps deep; else the usual approximation."""
    own = np.zeros((g.nodes, LABELS))
    own[: len(fits)] = field.node[g.features].sum(1)
    own[np.flatnonzero(fits >= 0), fits[fits >= 0]] += EVIDENCE
    alike = np.eye(LABELS)
    pair = np.stack([field.chain, field.same[0] * alike, field.same[1] * alike])[g.kind]
    there = back = np.zeros((len(g.a), LABELS))  # messages to b and to a

    def gathered(there, back):
        total = own.copy()
        for k in range(LABELS):
            total[:, k] += np.bincount(g.b, there[:, k], g.nodes) + np.bincount(g.a, back[:, k], g.nodes)
        return total

    def passed(x):
        return np.log(np.exp(x - x.max((1, 2), keepdims=True)).sum(1))

    for _ in range(passes if len(g.a) else 0):
        total = gathered(there, back)
        to_b = _normal(passed(pair + (total[g.a] - back)[:, :, None]), 1)
        to_a = _normal(passed(pair.transpose(0, 2, 1) + (total[g.b] - there)[:, :, None]), 1)
        there, back = (there + to_b) / 2, (back + to_a) / 2
    total = gathered(there, back)
    edge = _normal(pair + (total[g.a] - back)[:, :, None] + (total[g.b] - there)[:, None, :], (1, 2))
    return np.exp(_normal(total, 1)), np.exp(edge)


def fit(documents: list[list[Mention]], steps: int = 60, rate: float = 0.3, hold: float = 0.02, seed: int = 3) -> Field:
    """A field that predicts the patterns which half of the mentions hide, by gradient steps
    on the likelihood; ``hold`` pulls the potentials back to where they start."""
    field, first = Field.start(), Field.start()
    g = graph(documents)
    if not len(g.fits):
        return field
    label = np.full(g.nodes, NONE)
    label[: len(g.fits)] = np.where(g.fits >= 0, g.fits, NONE)
    shared = g.kind > 0
    np.minimum.at(label, g.b[shared], label[g.a[shared]])  # a shared node takes its mentions' pattern
    truth, rng = np.eye(LABELS)[label], np.random.default_rng(seed)
    size = np.array([len(g.fits), (g.kind == 0).sum(), (g.kind == 1).sum(), (g.kind == 2).sum()])
    speed = [np.zeros_like(x) for x in (field.node, field.chain, field.same)]
    for _ in range(steps):
        shown = np.where(rng.random(len(g.fits)) < 0.5, g.fits, -1)
        node, edge = marginals(field, g, shown, 6)
        missing = (truth - node)[: len(g.fits)]
        slope = np.zeros_like(field.node)
        np.add.at(slope, g.features, missing[:, None, :])
        chained = g.kind == 0
        pairs = truth[g.a[chained], :, None] * truth[g.b[chained], None, :] - edge[chained]
        agree = (label[g.a] == label[g.b]) - np.trace(edge, axis1=1, axis2=2)
        slopes = (slope, pairs.sum(0), np.array([agree[g.kind == k].sum() for k in (1, 2)]))
        values, starts = (field.node, field.chain, field.same), (first.node, first.chain, first.same)
        for value, start, s, v in zip(values, starts, slopes, speed):
            s = s - hold * size[0] ** 0.5 * (value - start)
            v += s**2
            value += rate * s / np.sqrt(v + 1e-8)
    return field


def train(documents: DataFrame, rows: int = 3000, most_bytes: int = 20_000_000) -> Field:
    """A field learnt from a sample of the texts that hold a mention: those with the least hash
    of their id, at most ``rows`` and ``most_bytes`` in all. Labels are never read."""
    some = documents.where(F.col("doc_id").isNotNull() & F.col("text").rlike(ANY)).select(
        F.col("doc_id").alias("_id"), F.octet_length("text").alias("bytes")
    )
    chosen, total = [], 0
    for r in some.orderBy(F.xxhash64("_id"), "_id", "bytes").limit(rows).collect():
        if total + r.bytes <= most_bytes:
            chosen.append((r["_id"],))
            total += r.bytes
    if not chosen:
        return Field.start()
    ids = documents.sparkSession.createDataFrame(chosen, some.select("_id").schema).distinct()
    texts = documents.join(F.broadcast(ids), documents["doc_id"] == ids["_id"], "left_semi").select("doc_id", "text")
    read = sorted((r.doc_id, r.text or "") for r in texts.collect())
    return fit([mentions(t, exact_spans(t)) for _, t in read])


def _spans(texts: list[str], field: Field, sure: float) -> list[tuple[list, list]]:
    """(exact, all) spans of each text as (start, kind, end)."""
    exact = [exact_spans(t) for t in texts]
    found = [mentions(t, e) for t, e in zip(texts, exact)]
    g = graph(found)
    chance = marginals(field, g, g.fits)[0][: len(g.fits), :NONE] if len(g.fits) else np.zeros((0, NONE))
    kind = np.where((g.fits < 0) & (chance.max(1) >= sure), chance.argmax(1), -1).tolist()
    out, at = [], 0
    for e, d in zip(exact, found):
        more = [(m.start, k, m.end) for m, k in zip(d, kind[at:at + len(d)]) if k >= 0]
        at += len(d)
        out.append((e, sorted(e + more)))
    return out


def _lists(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
    start, kind, end = np.array([s for x in spans for s in x], np.int64).reshape(-1, 3).T
    names = pa.array(KINDS).take(pa.array(kind))
    each = pa.StructArray.from_arrays([names, pa.array(start), pa.array(end)], ["kind", "start", "end"])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, spans)]).astype(np.int32), each)


def personal_data(documents: DataFrame, field: Field, sure: float = 0.9) -> DataFrame:
    """(doc_id, exact, spans): what the patterns find in each text, and that together with the
    mentions which the field gives a kind with probability ``sure`` or more.

    Spans are (kind, start, end) in code points, the end exclusive, by start and kind. Texts are
    read whole; a null text is an empty one and has none. Repeated rows give equal rows, those
    without an id too, and other columns are left out."""

    def run(batches):
        for batch in batches:
            for rows in slices(batch, most_bytes=4_000_000):
                text = pc.fill_null(rows.column("text"), "")
                some = pc.match_substring_regex(text, ANY)
                exact, spans = [[]] * len(text), [[]] * len(text)
                places = np.flatnonzero(some.to_numpy(zero_copy_only=False)).tolist()
                for i, (first, every) in zip(places, _spans(text.filter(some).to_pylist(), field, sure)):
                    exact[i], spans[i] = first, every
                yield pa.record_batch([rows.column("doc_id"), _lists(exact), _lists(spans)], ["doc_id", "exact", "spans"])

    return ids_back(id_and_text(documents).mapInArrow(run, _ROWS))


def run_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in all documents, as counts, a checksum and text."""
    documents = read_table(spark, source, "documents")
    found = personal_data(documents, train(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("exact")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )

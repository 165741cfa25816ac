"""Document quality by gated attention over passages.

A document is a bag of passages with one label for the whole bag. Every passage is
encoded; a gate, the product of a tanh and a sigmoid unit, weighs how much each counts;
the weighted mean is scored by a logistic unit. Encoder, gate and scorer are trained
together on document labels, so the model finds by itself which passages decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.byte_features import BUCKETS, all_passages, passages
from listinglens.llm.common import fold, labelled_sample, read_table
from listinglens.llm.token_ids import text_column


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Parameters by name; see :func:`_forward` for what each does."""

    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag of passages."""
        return _forward(self.weights, features, first)["score"].astype(np.float64)


def _forward(w, x, first):
    start, size = first[:-1], np.diff(first)
    h = np.tanh(x @ w["encode"] + w["encode0"])
    t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
    logit = (t * g) @ w["attend"]
    raised = np.exp(logit - np.repeat(np.maximum.reduceat(logit, start), size))
    a = raised / np.repeat(np.add.reduceat(raised, start), size)
    z = np.add.reduceat(a[:, None] * h, start)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ w["score"] + w["score0"])}


def _gradients(w, x, first, labels):
    """Gradients of the mean log loss."""
    f, start, size = _forward(w, x, first), first[:-1], np.diff(first)
    error = (f["score"] - labels) / len(labels)
    dz = np.repeat(error, size)[:, None] * w["score"]
    pull = (dz * f["h"]).sum(1)
    dlogit = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, start), size))
    dt = dlogit[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
    dg = dlogit[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ dh, "encode0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
        "attend": (f["t"] * f["g"]).T @ dlogit, "score": f["z"].T @ error, "score0": error.sum(),
    }


def fit(sample: pd.DataFrame, width: int = 24, rounds: int = 25, batch: int = 64, seed: int = 7) -> AttentionModel:
    """Train on (text, label 0 or 1) rows. With one label only, or no rows, the model
    answers that label's share, or one half, for every text."""
    rng = np.random.default_rng(seed)
    labels = sample.label.to_numpy(np.float32)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    w = {
        "encode": rng.normal(0, 1.0, (BUCKETS, width)), "encode0": np.zeros(width),
        "tanh": rng.normal(0, 0.3, (width, width)), "gate": rng.normal(0, 0.3, (width, width)),
        "attend": rng.normal(0, 0.3, width), "score": np.zeros(width), "score0": np.log(share / (1 - share)),
    }
    w = {k: np.asarray(v, np.float32) for k, v in w.items()}
    if len(set(labels)) < 2:
        return AttentionModel(w)
    x, first = all_passages(sample.text)
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(rounds):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            docs = order[i:i + batch]
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            bags = np.concatenate([[0], np.cumsum(np.diff(first)[docs])])
            step += 1
            for k, g in _gradients(w, x[rows], bags, labels[docs]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                w[k] = (w[k] - 0.005 * move - 1e-4 * w[k] * (k == "encode")).astype(np.float32)
    return AttentionModel(w)


def scorer(model: AttentionModel):
    """A UDF of a text column: the score of every text, whole and by itself. Null and empty
    texts get one common score."""
    return text_column(lambda text: pa.array(model.score(*passages(text))), "double", most_bytes=2_000_000)


def train(documents: DataFrame, labels: DataFrame, rows: int = 1500, folds: int = 5) -> AttentionModel:
    """Fit ``labels.quality`` on at most ``rows`` documents of each label, none of fold 0."""
    known = labels.where(fold(F.col("doc_id"), folds) != 0)
    return fit(labelled_sample(documents, known, "quality", rows))


def run_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality scores of all documents; a document passes from 0.3 on."""
    documents = read_table(spark, source, "documents")
    model = train(documents, read_table(spark, source, "labels"))
    scored = documents.select("doc_id", scorer(model)("text").alias("score"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )

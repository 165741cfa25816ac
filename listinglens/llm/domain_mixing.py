"""Mixes documents to target domain weights when domains are only known softly.

A classifier learnt from labelled documents gives every document a probability for each
domain. Its rate says how often it should be used; a domain's expected size is the sum of
words x rate x probability. Least squares finds nonnegative rates, near one, whose sizes
match the targets. The descent is distributed: a step needs only the domains' sizes, one
aggregate over the stored probabilities, and a document's rate follows from its own
probabilities and the few numbers of the steps so far, so no state is kept per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.byte_features import BUCKETS, all_passages, passages
from listinglens.llm.common import WORD, read_table, stored
from listinglens.llm.token_ids import text_column


@dataclass
class DomainModel:
    """A linear softmax over a text's mean passage features."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """The probability of each domain, a row a text."""
        x, first = passages(texts)
        mean = np.add.reduceat(x @ self.weights, first[:-1]) / np.diff(first)[:, None] + self.bias
        raised = np.exp(mean - mean.max(1, keepdims=True))
        return (raised / raised.sum(1, keepdims=True)).astype(np.float64)


def fit_domains(sample: pd.DataFrame, rounds: int = 200, rate: float = 20.0) -> DomainModel:
    """Train on (text, domain) rows by gradient descent. Without rows there is one domain
    named '' that holds everything."""
    domains = sorted(set(sample.domain)) or [""]
    weights = np.zeros((BUCKETS, len(domains)), np.float32)
    if len(domains) == 1:
        return DomainModel(domains, weights, np.zeros(1))
    x, first = all_passages(sample.text)
    x = np.add.reduceat(x, first[:-1]) / np.diff(first)[:, None].astype(np.float32)
    truth = (sample.domain.to_numpy()[:, None] == np.array(domains)).astype(np.float32)
    bias = np.log(truth.mean(0))
    for _ in range(rounds):
        score = x @ weights + bias
        raised = np.exp(score - score.max(1, keepdims=True))
        error = (raised / raised.sum(1, keepdims=True) - truth) / len(x)
        weights -= np.float32(rate) * (x.T @ error).astype(np.float32)
        bias -= error.sum(0)
    return DomainModel(domains, weights, bias)


def train_domains(documents: DataFrame, domain: str, rows: int = 3000, max_chars: int = 20_000) -> DomainModel:
    """Fit the classifier on at most ``rows`` documents whose ``domain`` column is known and
    whose text has at most ``max_chars`` characters."""
    known = documents.where(F.col(domain).isNotNull() & (F.length("text") <= max_chars))
    chosen = known.select(F.col("doc_id").alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = documents.select(F.col("doc_id").alias("_id"), F.col("text"), F.col(domain).alias("domain"))
    sample = texts.join(F.broadcast(chosen.distinct()), "_id").dropna().toPandas()
    return fit_domains(sample.sort_values(["_id", "domain", "text"], ignore_index=True))


@dataclass
class Mixture:
    """A fitted mixture: how to turn a document's domain probabilities into its rate."""

    model: DomainModel
    steps: list[list[float]]
    least: float

    def rate(self, posterior: Column) -> Column:
        """The document's rate: the projected steps, replayed."""
        if not self.steps:
            return F.lit(1.0)
        steps = F.array(*[F.array(*map(F.lit, step)) for step in self.steps])

        def move(rate, step):
            pull = F.lit(0.0)
            for d in range(len(self.model.domains)):
                pull = pull + F.get(posterior, F.lit(d)) * F.get(step, F.lit(d))
            return F.greatest(F.lit(float(self.least)), rate - pull)

        return F.aggregate(steps, F.lit(1.0), move)


def measured(documents: DataFrame, model: DomainModel, *columns) -> DataFrame:
    """``columns``, the number of words, and the domain probabilities of every document."""
    posterior = text_column(
        lambda text: pa.array(list(model.posteriors(text)), pa.list_(pa.float64())), "array<double>", 2_000_000
    )
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    return documents.select(*columns, words.alias("words"), posterior("text").alias("posterior"))


def fit_mixture(
    table: DataFrame,
    model: DomainModel,
    weights: dict[str, float] | None = None,
    flatten: float = 0.7,
    least: float = 0.0,
    tolerance: float = 0.002,
    most_steps: int = 60,
) -> Mixture:
    """Rates for the documents of a ``measured`` table.

    ``weights`` gives each domain's share of all words; by default it is the present share
    to the power ``flatten``, which lifts small domains. The total is the smallest at which
    no domain has to shrink. Steps end when every domain is within ``tolerance`` of its
    target, or after ``most_steps``, as targets may be out of reach of soft memberships.

    With domain sizes as scale and words as each document's weight, the least-squares
    problem has no curvature above one, so steps of length one always converge."""
    domains = range(len(model.domains))

    def sizes(mix):
        rate = mix.rate(F.col("posterior"))
        sums = [F.sum(F.col("words") * F.col("rate") * F.get("posterior", F.lit(d))) for d in domains]
        row = table.select("words", "posterior", rate.alias("rate")).agg(*[s.alias(f"d{d}") for d, s in zip(domains, sums)]).first()
        return np.array([x or 0.0 for x in row])

    mix = Mixture(model, [], least)
    now = start = sizes(mix)
    if not start.sum():
        return mix
    share = start**flatten if weights is None else np.array([weights.get(d, 0.0) for d in model.domains])
    share = share / share.sum()
    target = share * (start / np.maximum(share, 1e-12))[share > 0].max()
    for _ in range(most_steps):
        if (np.abs(now - target) <= tolerance * np.maximum(target, 1)).all():
            break
        mix.steps.append(((now - target) / np.maximum(start, 1)).tolist())
        now = sizes(mix)
    return mix


def copies(rate: Column) -> Column:
    """How often to use a document: its rate, rounded up or down by a draw that depends on
    its id alone, so that the mean over documents keeps the rate."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.floor(rate + draw).cast("int")


def mix_documents(documents: DataFrame, domain: str, least: float = 0.0, **options) -> DataFrame:
    """The documents, all their columns kept, each as often as its rate says.

    Null and empty texts hold no words and get the rate of their probabilities like any
    other; an empty table stays empty; extra columns may have any name."""
    model = train_domains(documents, domain)
    mix = fit_mixture(stored(measured(documents, model), "domains"), model, least=least, **options)
    row = F.struct(*[documents[c] for c in documents.columns]).alias("_row")
    used = measured(documents, model, row, "doc_id").select(
        "_row", F.explode(F.array_repeat(F.lit(0), copies(mix.rate(F.col("posterior"))))).alias("_copy")
    )
    return used.select("_row.*")


def run_domain_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Rate and number of copies of every document for flatter language shares."""
    documents = read_table(spark, source, "documents")
    model = train_domains(documents, "lang")
    table = stored(measured(documents, model, F.col("doc_id").cast("bigint").alias("doc_id")), "domains")
    mix = fit_mixture(table, model)
    rates = table.withColumn("rate", mix.rate(F.col("posterior")))
    likeliest = F.get(F.array(*map(F.lit, model.domains)), (F.array_position("posterior", F.array_max("posterior")) - 1).cast("int"))
    return rates.select("doc_id", "words", likeliest.alias("domain"), "posterior", "rate", copies(F.col("rate")).alias("copies"))

"""Classifiers and mixing: accuracy on documents kept out of training, and odd rows."""

import pandas as pd
import pytest

from listinglens.llm import attention_quality, domain_mixing, subword_toxicity
from listinglens.llm.common import read_table


def _ranked_right(rows, label):
    """The chance that a random positive outranks a random negative."""
    good, bad = rows[rows[label] == 1].score, rows[rows[label] == 0].score
    return sum((good > b).sum() + 0.5 * (good == b).sum() for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("run, label, least", [
    (attention_quality.run_quality_scores, "quality", 0.97), (subword_toxicity.run_toxicity_scores, "toxic", 0.88),
])
def test_held_out_accuracy(spark, sf01, run, label, least):
    scored = run(spark, sf01).where("held_out").join(read_table(spark, sf01, "labels"), "doc_id").toPandas()
    assert _ranked_right(scored.dropna(subset=[label]), label) > least


@pytest.mark.parametrize("module, label", [(attention_quality, "quality"), (subword_toxicity, "toxic")])
def test_odd_rows_and_single_label(odd_documents, no_documents, module, label):
    model = module.fit(pd.DataFrame({"text": ["one text"], "label": [1]}))
    scores = odd_documents.select("doc_id", module.scorer(model)("text").alias("s")).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r.s <= 1 for r in scores)
    assert no_documents.select(module.scorer(model)("text")).count() == 0


def test_misspelt_insult_is_near_the_known_one():
    # Made up for the test.
    clean = [f"a calm plain sentence number {i} about weather and food" for i in range(60)]
    toxic = [f"{c} you utter blockhead" for c in clean]
    model = subword_toxicity.fit(pd.DataFrame({"text": clean + toxic, "label": [0] * 60 + [1] * 60}))
    import pyarrow as pa

    known, misspelt, other = model.score(pa.array(["you utter blockhead", "you blockheadd", "some weather about food"]))
    assert known > 0.5 and misspelt > 0.5 > other


def test_mixture_reaches_its_targets(spark, odd):
    documents = read_table(spark, odd, "documents")
    model = domain_mixing.train_domains(documents, "lang")
    table = domain_mixing.measured(documents, model, "doc_id").cache()
    weights = {d: 1 / len(model.domains) for d in model.domains}
    mix = domain_mixing.fit_mixture(table, model, weights)
    rows = table.select("words", "posterior", mix.rate(table.posterior).alias("rate")).collect()
    sizes = [sum(r.words * r.rate * r.posterior[d] for r in rows) for d in range(len(weights))]
    assert max(sizes) <= 1.01 * min(sizes) and min(r.rate for r in rows) >= 0


def test_mixing_keeps_columns_and_documents(odd_documents, no_documents):
    mixed = domain_mixing.mix_documents(odd_documents, "lang", least=1.0)
    assert mixed.columns == odd_documents.columns
    assert mixed.count() >= odd_documents.count()
    assert domain_mixing.mix_documents(no_documents, "lang").count() == 0

"""Personal data: patterns against plain regular expressions, and what the field adds.

All addresses and numbers in this file are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from listinglens.llm import personal_data as pd_
from listinglens.llm.personal_spans import KINDS, exact_spans, mentions

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _plain(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            check = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits)))
            if kind == 1 and any(int(part) > 255 for part in m.group().split(".")):
                continue
            if kind == 2 and not (12 <= len(digits) <= 19 and check % 10 == 0):
                continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(["0123456789", ".@a-_ ", "+() .1", "a@b.c"])) for _ in range(rng.randrange(60)))
        assert exact_spans(text) == _plain(text), text


def test_one_long_word_takes_linear_time():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "a" * 500_000 + "@", "1." * 300_000, "+1" * 300_000):
        mentions(text, exact_spans(text))


def test_messages_give_exact_marginals_on_a_chain():
    """Against the sum over all labellings of three neighbouring mentions."""
    rng = np.random.default_rng(5)
    text = "1111 x 22222 y 333333"
    g = pd_.graph([mentions(text, [])])
    field = pd_.Field(rng.normal(size=(4096, 5)), rng.normal(size=(5, 5)), np.ones(2))
    own = field.node[g.features].sum(1)
    joint = np.exp(own[0][:, None, None] + own[1][None, :, None] + own[2] + field.chain[:, :, None] + field.chain[None])
    joint /= joint.sum()
    node, edge = pd_.marginals(field, g, np.full(3, -1), 60)
    np.testing.assert_allclose(node, [joint.sum((1, 2)), joint.sum((0, 2)), joint.sum((0, 1))], atol=1e-6)
    np.testing.assert_allclose(edge[0], joint.sum(2), atol=1e-6)


def _texts(rng):
    """Made-up letters with a phone number and an address, and order numbers that are neither."""
    words = "please call write order from about today thanks".split()
    for _ in range(400):
        number = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04}"
        address = f"u{rng.randrange(10**6)}@host{rng.randrange(9)}.example"
        order = str(rng.randrange(10**7, 10**8))
        fill = [rng.choice(words) for _ in range(6)]
        yield " ".join([*fill[:2], number, *fill[2:4], address, "no", order, *fill[4:], rng.choice([number, address, order])]), number, address


def test_other_forms_of_known_data_are_found(spark):
    rng = random.Random(2)
    learn = [mentions(t, exact_spans(t)) for t, _, _ in _texts(rng)]
    field = pd_.fit(learn)
    rows, expected = [], []
    for i, (text, number, address) in enumerate(_texts(rng)):
        again = number[3:].replace(") ", ").") if i % 2 else address.replace("@", " [at] ").replace(".", " [dot] ")
        start = len(text) + 8
        rows.append((i, f"{text} again: {again}"))
        expected.append((KINDS[3] if i % 2 else KINDS[0], start, start + len(again)))
    found = {
        r.doc_id: r for r in pd_.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), field).collect()
    }
    hits = sum(expected[i] in [tuple(s) for s in r.spans] for i, r in found.items())
    added = sum(len(r.spans) - len(r.exact) for r in found.values())
    assert hits >= 0.95 * len(rows)
    assert added - hits <= 0.02 * len(rows)
    assert all(set(r.exact) <= set(r.spans) for r in found.values())


def test_odd_texts(spark, odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        field = pd_.train(documents)
        rows = pd_.personal_data(documents, field).collect()
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in documents.collect())


def test_given_texts(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    text = {r.doc_id: r.text or "" for r in documents.dropDuplicates(["doc_id"]).collect()}
    for r in pd_.personal_data(documents, pd_.train(documents)).dropDuplicates(["doc_id"]).collect():
        if r.doc_id is not None:
            assert [(s.start, KINDS.index(s.kind), s.end) for s in r.exact] == _plain(text[r.doc_id])


def test_counts_and_checksums(spark, odd):
    rows = pd_.run_personal_data(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        kinds = [s.split(":")[0] for s in r.spans.split(",") if s]
        assert all(r[f"n_{k}"] <= kinds.count(k) for k in KINDS)
        if len(kinds) == sum(r[f"n_{k}"] for k in KINDS):
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()

"""Rearranged texts against a unit-by-unit version in plain Python."""

import hashlib
import re

from pyspark.sql import functions as F

from listinglens.llm.fill_in_middle import fill_in_middle, restored


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, form, out, len(prefix), len(middle)


def _check(documents):
    done = fill_in_middle(documents)
    found = done.select("doc_id", "n", "form", "text", "prefix_chars", "middle_chars").collect()
    rows = documents.select("doc_id", "text").collect()
    key = lambda x: tuple((v is not None, v) for v in x)
    assert sorted(map(tuple, found), key=key) == sorted(((i, *_expected(i, t)) for i, t in rows), key=key)
    back = done.select("doc_id", restored(F.col("text"), F.col("form"))).collect()
    assert sorted(map(tuple, back), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    return {r.form for r in found}


def test_odd_texts(odd_documents, no_documents):
    _check(odd_documents)
    assert fill_in_middle(no_documents).count() == 0


def test_marks_and_marginal_characters(spark):
    """Made up: marks, halves of marks at every border, and characters of every UTF-8 width."""
    texts = ["a <P> b", "<P <S M> <", "><>", "é", "é世🙂\x00\x7f\x80ÿ a", "one two\nthree  four", "<<<P", "P>S>M>"]
    rows = [(100 * k + i, t) for k in range(12) for i, t in enumerate(texts)]
    assert _check(spark.createDataFrame(rows, "doc_id bigint, text string")) == {"plain", "psm", "spm"}


def test_real_texts(spark, odd):
    _check(spark.read.parquet(f"{odd}/documents.parquet"))

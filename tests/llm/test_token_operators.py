"""Packing and storing token ids: exact round trips against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listinglens.llm import packing, range_coder, token_store
from listinglens.llm.common import tokenizer_file
from listinglens.llm.token_ids import WordEncoder


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


def _expected(documents, vocabulary, end_id):
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end_id]) for r in documents.collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))


@pytest.mark.parametrize("ids", [[], [0], [7] * 5000, [2**32 - 1, 0, 3] * 700, list(range(3000))])
@pytest.mark.parametrize("block", [5, 4096])
def test_coder_round_trip(ids, block):
    ids = np.array(ids, np.uint32)
    assert (range_coder.decode(range_coder.encode(ids, block)) == ids).all()


def test_coder_finds_damage():
    message = bytearray(range_coder.encode(np.arange(1000, dtype=np.uint32), 100))
    message[len(message) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(message))


def test_coder_reads_messages_without_the_flag_for_small_ids():
    ids = np.arange(3000, dtype=np.uint32) % 700
    message = bytearray(range_coder.encode(ids, 100))
    assert message[7] == 1
    message[7] = 0
    assert (range_coder.decode(bytes(message)) == ids).all()


# Made up for the test: letters of several scripts, and words that only look like plain ones.
ODD_WORDS = [
    "plain", "Über", "Ünïcode", "世界", "İstanbul", "ΣΑΣ", "e\u0301a", "\u1112\u1161\u11ab", "ǅ", "ª", "ﬁn", "naïve!!", "größe,%%%",
    "it's", "x1y", "a|b", "<|endoftext|>", "word<|endoftext|>.", "don't.", "हिन्दी", "ไทย", "#tag", "a.b.", "世界。", "世界.",
    "İ!", "\u0958!", "я?!", "é...",
]


def test_words_have_the_tokenizers_own_ids_whatever_is_remembered(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    encoder = WordEncoder(vocabulary, remember=8)
    for shift in range(6):
        texts = [" ".join(ODD_WORDS[shift:]), "\n".join(ODD_WORDS[::-1]), "plain " * 5 + f"only{'abcdef'[shift]}\t", ""]
        ids, sizes = encoder.encode(pa.array(texts), 2)
        expected = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
        assert ids.tolist() == [i for one in expected for i in one]
        assert sizes.tolist() == [len(one) for one in expected]


def test_frequent_words_are_encoded_once(vocabulary, monkeypatch):
    encoder, coded = WordEncoder(vocabulary, remember=40), []
    original = encoder._coded
    monkeypatch.setattr(encoder, "_coded", lambda words: coded.extend(words) or original(words))
    letters = "abcdefghijklmnopqrst"
    for a in letters:
        encoder.encode(pa.array(["frequent words " * 50 + " ".join(f"rare{a}{b}" for b in letters)]), 2)
    assert len(coded) == 2 + len(letters) ** 2
    assert len(encoder.number) <= 40 + 2 + len(letters)


def test_store_returns_all_ids_in_order(odd_documents, vocabulary):
    stored = token_store.encode_documents(odd_documents, vocabulary, segment_ids=2000)
    rows = sorted(token_store.decode_documents(stored).collect(), key=lambda r: r.start)
    expected = _expected(odd_documents, vocabulary, 2)
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    start = 0
    for row, (_, ids) in zip(rows, expected):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_keeps_every_id_once(odd_documents, vocabulary):
    capacity = 64
    pieces = packing.pack(odd_documents, vocabulary, capacity).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        texts.setdefault(p.sequence_id, []).append(p)
    for parts in texts.values():
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts) <= capacity
    total = sum(p.length for p in pieces)
    expected = _expected(odd_documents, vocabulary, 1)
    assert total == sum(len(ids) for _, ids in expected)
    for doc_id, ids in expected:
        own = [p for p in pieces if p.doc_id == doc_id]
        assert all(np.frombuffer(p.ids, "<u4").tolist() == ids[p.start:p.start + p.length] for p in own)
        assert all(p.doc_tokens == len(ids) for p in own)


def test_best_ends_is_optimal():
    rng = np.random.default_rng(5)
    for _ in range(60):
        ends = np.cumsum(rng.integers(1, 6, 9))
        costs = rng.integers(0, 7, 9).astype(float)
        best = {0: 0.0}
        for j, end in enumerate(ends.tolist()):
            best[end] = min(v + 8 - (end - i) + costs[j] for i, v in best.items() if end - i <= 8)
        chosen = packing.best_ends(ends, costs, 8)
        cost = dict(zip(ends.tolist(), costs))
        assert sum(8 - (b - a) + cost[b] for a, b in zip([0, *chosen], chosen)) == best[int(ends[-1])]


def test_empty_table(no_documents, vocabulary):
    assert packing.pack(no_documents, vocabulary).count() == 0
    assert token_store.decode_documents(token_store.encode_documents(no_documents, vocabulary)).count() == 0


def test_checksum_matches_ids(odd_documents, vocabulary):
    row = packing.pack(odd_documents.where("doc_id = 3"), vocabulary).selectExpr("crc32(ids) as crc", "ids").first()
    assert row.crc == zlib.crc32(row.ids)

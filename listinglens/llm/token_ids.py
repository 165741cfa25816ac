"""Token ids of whole columns of text, encoding each distinct word once.

The vocabularies used here never form a token across white space, so a text's ids are
those of its words in a row. Words follow a steep frequency law: looking up known words
and encoding only new ones does a fraction of the work of encoding every text.
"""

from __future__ import annotations

import os
import unicodedata
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F


BAR = "|"
# A letter with marks after it that no added token ends with. Not any letter will do: some turn
# into a letter and an accent, which the vocabulary takes together with the marks.
MARKS = r"([a-zß-öø-ÿа-я一-龥])([!#$%&*.,:;?]+)(\s)"


class Spelling(dict):
    """What each letter becomes within a word before the vocabulary's model sees it, for
    ``str.translate``. A space stands for a character that would part the word."""

    def __init__(self, tokenizer):
        self.normal, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        parts = self.split(self.normal(f"a{chr(code)}a"))
        self[code] = parts[0][0][1:-1] if len(parts) == 1 else " "
        return self[code]


class WordEncoder:
    """Encodes Arrow string arrays; remembers the ids of about ``remember`` words, those that
    came most often."""

    def __init__(self, path: str, remember: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        bar = self._ids(BAR)
        self.bar = bar[0] if len(bar) == 1 else None
        # Where the vocabulary ignores case and parts marks from letters anyway, doing both
        # first leaves fewer distinct words to encode and the same ids.
        self.simplify = self._ids("Ab, Cdé!#$%&*.,:;?\n") == self._ids("ab , cdé !#$%&*.,:;?")
        # Its model alone then does for words of letters; the steps before it cost more than it does.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelling = None
        if self.simplify and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer and not any(map(str.isalpha, added)):
            self.spelling = Spelling(self.tokenizer)
            word = "abcdefghijklmnopqrstuvwxyzé"
            if self._letters([word.translate(self.spelling)]) != [self._ids(word)]:
                self.spelling = None
        self.number: dict[str, int] = {}  # in rising order
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, spelled: list[str]) -> list[list[int]]:
        """The ids of words in the model's own spelling."""
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(w)] for w in spelled]

    def _ids_of(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the numbered words in a row, where each word's ids end)."""
        starts = self.starts[which]
        lengths = self.starts[which + 1] - starts
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())], ends

    def _forget(self) -> None:
        """Keep three quarters of ``remember``: frequent words stay, rare ones are encoded anew."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.remember * 3 // 4])
        self.ids, ends = self._ids_of(kept)
        self.starts, self.uses = np.append(0, ends), self.uses[kept] // 2
        words = list(self.number)
        self.number = {words[k]: i for i, k in enumerate(kept.tolist())}

    def _numbers(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """The number of each word, learning the ids of new ones. ``times`` tells how often each came."""
        if len(self.number) > self.remember:
            self._forget()
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        new = [words[i] for i in unknown.tolist()]
        for group, coded in self._coded(new):
            flat, lengths = coded
            used = int(self.starts[-1])
            end = used + len(flat)
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids[:used], np.zeros(max(end, 2 * used), np.uint32)])
            self.ids[used:end] = flat
            self.number.update(zip(group, range(len(self.number), len(self.number) + len(group))))
            self.starts = np.concatenate([self.starts, used + np.cumsum(lengths)])
        numbers[unknown] = [self.number[w] for w in new]
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.uses[numbers] += times
        return numbers

    def _coded(self, words: list[str]):
        """(words, (their ids in a row, number of ids of each)) for parts of ``words``.

        Words of letters go to the model itself. For others, one call for many words with a bar
        between them costs less than a call a word.
        Words that hold a bar themselves go one by one."""
        def encode(texts):
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def in_a_row(coded):
            return np.fromiter(chain.from_iterable(coded), np.uint32), [len(ids) for ids in coded]

        if self.spelling is not None:
            letters, spelled, others = [], [], []
            for w in words:
                spelt = w.translate(self.spelling) if w.isalpha() and unicodedata.is_normalized("NFC", w) else " "
                if " " in spelt:
                    others.append(w)
                else:
                    letters.append(w)
                    spelled.append(spelt)
            if letters:
                yield letters, in_a_row(self._letters(spelled))
            words = others
        alone = [w for w in words if self.bar is None or BAR in w]
        if alone:
            yield alone, in_a_row(encode(alone))
        joined = [w for w in words if BAR not in w] if self.bar is not None else []
        if joined:
            rows = [f" {BAR} ".join(joined[i:i + 500]) + f" {BAR}" for i in range(0, len(joined), 500)]
            flat = np.concatenate([np.array(ids, np.uint32) for ids in encode(rows)])
            bars = np.flatnonzero(flat == self.bar)
            yield joined, (np.delete(flat, bars), np.diff(bars, prepend=-1) - 1)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text), ``end_id`` closing
        every text. A null text has only its end."""
        texts = pc.fill_null(texts, "")
        if self.simplify:
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), MARKS, r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        indices = coded.indices.to_numpy()
        which = self._numbers(coded.dictionary.to_pylist(), np.bincount(indices, minlength=len(coded.dictionary)))[indices]
        ids, before = self._ids_of(which)
        before = np.append(0, before)
        ends = before[np.cumsum(pc.list_value_length(words).to_numpy())]
        sizes = np.diff(ends, prepend=0) + 1
        return np.insert(ids, ends, np.uint32(end_id)), sizes


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for ``path``, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def slices(batch: pa.RecordBatch, text: str = "text", most_bytes: int = 8_000_000):
    """The rows of ``batch`` in runs of about ``most_bytes`` of text, one row at least,
    so that memory follows the run and not the batch."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size.astype(np.int64)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
    # Workers live on between tasks; what Arrow keeps for reuse would add up beside the JVM.
    pa.default_memory_pool().release_unused()


def text_column(function, kind: str, most_bytes: int = 2_000_000):
    """A vectorised UDF of a text column from ``function``, which takes an Arrow string array
    and gives one value a text; it is called on runs of about ``most_bytes``."""

    @F.arrow_udf(kind)
    def run(text: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([text], ["text"]), most_bytes=most_bytes)
        return pa.chunked_array([function(p.column(0)) for p in parts]).combine_chunks()

    return run

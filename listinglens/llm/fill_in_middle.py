"""Rearranges texts so that a language model learns to fill in a missing middle.

A text is cut into units, runs of ASCII letters or single other characters, and at two of
their borders into prefix, middle and suffix. Marks then tell a model which part it sees:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

The cuts and the form follow from a hash of the document's id, so a rerun gives the same
texts. The work is a chain of Arrow array functions over whole batches: units are lists,
flattened with the number of their text, told apart by their place in it, put back
together part by part and joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import id_and_text, ids_back, read_table
from listinglens.llm.token_ids import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "<[PSM]>"
# A unit in UTF-8: letters, or one byte with the continuation bytes that belong to it.
_UNIT = rb"[A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*"
_BREAK = b"\xff"  # never part of UTF-8
_ROWS = "doc_id bigint, n bigint, form string, text string, prefix_chars bigint, middle_chars bigint"


def draws(doc_id: Column) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the id alone."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint").alias(f"h{k + 1}") for k in range(4)]


def _parts(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """(units of each text, [prefixes, middles, suffixes]) for cuts at the smaller and larger
    of ``first`` and ``second``, each taken modulo the number of units plus one."""
    broken = pc.replace_substring_regex(texts.cast(pa.binary()), _UNIT, rb"\0" + _BREAK)
    lists = pc.split_pattern(broken, _BREAK)  # the last unit of every list is empty
    size = pc.list_value_length(lists).cast(pa.int64())
    cuts = [pa.array(h.to_numpy() % size.to_numpy()) for h in (first, second)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    unit, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    start = pa.array(np.cumsum(size.to_numpy()) - size.to_numpy())
    place = pc.subtract(pa.array(np.arange(len(unit))), start.take(parent))
    before, after = pc.less(place, low.take(parent)), pc.greater_equal(place, high.take(parent))

    def joined(role: pa.Array, sizes: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(sizes.to_numpy())).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, unit.filter(role)), b"").cast(pa.string())

    roles = [
        (before, low), (pc.invert(pc.or_(before, after)), pc.subtract(high, low)), (after, pc.subtract(size, high)),
    ]
    return pc.subtract(size, 1), [joined(*role) for role in roles]


def fill_in_middle(documents: DataFrame, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """(doc_id, n, form, text, prefix_chars, middle_chars): every text rearranged.

    ``plain`` texts of a hundred stay as they are, and of the others ``suffix_first`` of a
    hundred take the form spm. Texts that are empty or hold a mark are always plain; a null
    text is an empty one. ``n`` counts units; the lengths of prefix and middle are in
    characters and null for plain texts. Texts are cut whole whatever their length. Repeated
    rows come out as often as they come in, alike; rows without an id share their draws.
    Other columns are left out."""

    def run(batches):
        for batch in batches:
            for rows in slices(batch, most_bytes=2_000_000):
                texts = rows.column("text")
                n, (prefix, middle, suffix) = _parts(texts, rows.column("h1"), rows.column("h2"))
                psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
                spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
                kept = pc.or_(
                    pc.or_(pc.equal(n, 0), pc.match_substring_regex(texts, _MARK)),
                    pa.array(rows.column("h3").to_numpy() % 100 >= 100 - plain),
                )
                late = pa.array(rows.column("h4").to_numpy() % 100 < suffix_first)
                form = pc.if_else(kept, "plain", pc.if_else(late, "spm", "psm"))
                none = pa.scalar(None, pa.int64())
                yield pa.record_batch(
                    [rows.column("doc_id"), n, form, pc.if_else(kept, texts, pc.if_else(late, spm, psm)),
                     pc.if_else(kept, none, pc.utf8_length(prefix).cast(pa.int64())),
                     pc.if_else(kept, none, pc.utf8_length(middle).cast(pa.int64()))],
                    ["doc_id", "n", "form", "text", "prefix_chars", "middle_chars"],
                )

    rows = id_and_text(documents, *draws(F.col("doc_id")))
    return ids_back(rows.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(run, _ROWS))


def restored(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its result and form."""
    part = F.split(text, _MARK)
    return F.when(form == "plain", text).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(
        F.concat(part[2], part[3], part[1])
    )


def run_fill_in_middle(spark: SparkSession, source: str) -> DataFrame:
    """Rearranges all documents; gives checksums of the new texts and of those restored from them."""
    done = fill_in_middle(read_table(spark, source, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )

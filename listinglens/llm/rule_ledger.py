"""Quality rules kept as a ledger: measured once, judged by any policy afterwards.

:func:`ledger` evaluates every rule for every document and stores its measurements with
one failure bit per rule. A policy is a set of rules under a version name, so judging is
one bitwise AND, a new policy needs no second look at the texts, and :func:`ablation`
tells from the stored bits what each rule of a policy removes by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import WORD, read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# In bit order. Append new rules; never reorder, as stored ledgers hold these bits.
RULE_NAMES = (
    "too_few_words", "repeated_words", "symbol_heavy", "repeated_lines", "odd_word_length", "shouting",
)
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "symbol_heavy", "repeated_lines"),
    "v2": RULE_NAMES,
}


def _rules() -> dict[str, Column]:
    """When a document fails each rule."""
    n, c = F.col("n_words"), F.col
    return {
        "too_few_words": n < 10,
        "repeated_words": 100 * c("n_repeat_words") > 20 * n,
        "symbol_heavy": 10 * c("n_symbols") > 3 * n,
        "repeated_lines": 10 * c("n_dup_lines") > 3 * c("n_lines"),
        "odd_word_length": (c("word_chars") < 2 * n) | (c("word_chars") > 25 * n),
        "shouting": 10 * c("n_capitals") > 6 * c("word_chars"),
    }


def mask(policy: str) -> int:
    """The failure bits that count under a policy."""
    return sum(1 << RULE_NAMES.index(rule) for rule in POLICIES[policy])


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def ledger(documents: DataFrame) -> DataFrame:
    """Every document's measurements (long) and ``failures``, a bit for each rule it fails.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` the words that lie in a window of five words
    found twice or more in the text. Null and empty texts have no words and so fail
    ``too_few_words``. Repeated rows are judged each by itself.

    Windows are compared within their row by a 64-bit hash of their words. Only a text with
    a repeated one sorts them, which makes repeated windows neighbours. Nothing is shuffled
    and no row is exploded.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("bigint").alias("n_capitals"),
    )
    hashed = read.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals",
        F.size("words").cast("bigint").alias("n_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    grams = hashed.withColumn(
        "grams",
        F.when(F.col("n_words") > WINDOW, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("hashes") - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
        )),
    ).drop("hashes")
    windows = grams.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("grams")) < F.size("grams"),
            F.array_sort(F.transform("grams", lambda g, i: F.struct(g.alias("hash"), i.alias("at")))),
        ),
    ).drop("grams")
    repeated = windows.withColumn(
        "repeated",
        F.array_sort(F.transform(
            F.filter("windows", lambda w, i: (
                F.get("windows", i - 1)["hash"].eqNullSafe(w["hash"])
                | F.get("windows", i + 1)["hash"].eqNullSafe(w["hash"])
            )),
            lambda w: w["at"],
        )),
    ).drop("windows")
    covered = F.aggregate(
        "repeated",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words")),
        lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    measured = repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop("repeated")
    rules = _rules()
    bits = [F.when(rules[name], F.lit(1 << bit)).otherwise(0) for bit, name in enumerate(RULE_NAMES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("bigint"))


def judge(entries: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: true where the document fails no rule of the policy."""
    return entries.withColumn("kept", F.col("failures").bitwiseAND(mask(policy)) == 0)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail nothing
    else, which are those the policy would keep without the rule. One pass over the bits."""
    failed = F.col("failures").bitwiseAND(mask(policy))
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << RULE_NAMES.index(rule)
        sums.append(F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(failed.bitwiseAND(bit) != 0).alias("failed"),
            F.count_if(failed == bit).alias("failed_alone"),
        ))
    return entries.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def run_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Judges all documents by the current policy and by the two base rules."""
    entries = judge(ledger(read_table(spark, source, "documents")), "v2")
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(mask("base")) != 0).alias("base_failed"), "kept", "failures",
    )

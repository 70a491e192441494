"""Heuristic quality rules, with results recorded so policies can change without rescanning text.

Text metrics are computed once, and each failed rule sets a bit in the `failures` bitmask. A policy
is a mask over those bits. Persist these results (the rule ledger) without the text column; policies
and ablations need only `failures`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickerlake.llm.arrays import hash_windows, get_parent_indices
from tickerlake.llm.corpus import make_document_udf, text_bytes, with_struct_fields
from tickerlake.llm.texts import NON_WHITESPACE, TextBuffer, WordIndex


@dataclass(frozen=True)
class Rule:
    """A quality rule whose `fails_if` is a SQL predicate over the `MEASUREMENTS` columns.

    Never reuse a `bit`: persisted ledgers depend on its meaning.
    """

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` of the `warnings`."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(4, "few_real_words", "100 * n_letter_words < 70 * n_words"),
    Rule(5, "one_word_dominates", "100 * top_word_count > 30 * n_words"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(8, "many_digits", "100 * n_digits > 20 * word_chars"),
    Rule(9, "too_long", "n_words > 100000"),
)
BASE_POLICY = Policy("v1", fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "shouting",
        "few_real_words",
        "one_word_dominates",
    ),
    warnings=("repeated_lines", "odd_word_length", "many_digits", "too_long"),
    tolerated=1,
)

_REPEAT_WINDOW = 8
# Byte values counted by each metric. Characters are counted by skipping UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": [
        byte for byte in range(256) if NON_WHITESPACE[byte] and byte >> 6 != 0b10
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(range(ord("A"), ord("Z") + 1)),
    "n_digits": list(b"0123456789"),
}
_LETTERS = bytes(byte > 0x7F or chr(byte).isalpha() for byte in range(256))
MEASUREMENTS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "top_word_count",
)


def build_rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the `MEASUREMENTS` columns and the `failures` bitmask in one pass, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line, and `n_repeat_words` counts words
    covered by a word 8-gram that occurs more than once in the text. Null or empty text has 0 for
    every metric, so it fails `too_short`. A rule passes if its predicate evaluates to null.
    """
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    metrics_udf = make_document_udf(
        _measure_texts, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )
    flags = (when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    failures = reduce(
        lambda mask, flag: mask.bitwiseOR(flag), flags, lit(0).cast("bigint")
    )
    return with_struct_fields(docs, metrics_udf(text_bytes())).withColumn(
        "failures", failures
    )


def passes_policy(
    policy: Policy, rules: Sequence[Rule] = RULES, failures: Column | None = None
) -> Column:
    """Return a boolean column that is true for ledger rows that pass `policy`."""
    failures = col("failures") if failures is None else failures
    rule_masks = {rule.name: 1 << rule.bit for rule in rules}
    fatal_bits = failures.bitwiseAND(sum({rule_masks[name] for name in policy.fatal}))
    warning_bits = failures.bitwiseAND(
        sum({rule_masks[name] for name in policy.warnings})
    )
    return (fatal_bits == 0) & (bit_count(warning_bits) <= policy.tolerated)


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute the impact of each `rule` under each `policy` from a single count by `failures`.

    `n_failed` counts documents that fail the rule, `n_rescued` rejected documents that would pass
    if it were ignored, and `n_lost` passing documents that would be rejected if it were fatal.
    `always_with` is the bitmask of rules failed by every document that fails this one, which helps
    identify redundant rules. An empty ledger returns no rows.
    """
    failures = col("failures")
    doc_count = col("count")
    ablations = (
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            (failures.bitwiseAND(1 << rule.bit) != 0).alias("failed"),
            passes_policy(policy, rules).alias("kept"),
            passes_policy(policy, rules, failures.bitwiseAND(~(1 << rule.bit))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in rules
    )
    outcomes = ledger.groupBy("failures").count().select("*", inline(array(*ablations)))

    def count_where(condition: str) -> Column:
        return F.sum(when(expr(condition), doc_count).otherwise(0))

    return outcomes.groupBy("policy", "rule").agg(
        count_where("kept").alias("n_kept"),
        count_where("failed").alias("n_failed"),
        count_where("kept_without AND NOT kept").alias("n_rescued"),
        count_where("kept AND failed").alias("n_lost"),
        bit_and(when(col("failed"), failures)).alias("always_with"),
    )


def _measure_texts(text: pa.Array):
    words = WordIndex(TextBuffer(text))
    values = text.to_numpy(zero_copy_only=False)
    vocab, word_ids = words.encode()
    histograms = np.array(
        [np.bincount(np.frombuffer(v, np.uint8), minlength=256) for v in values]
    )
    lines_by_doc = [
        [line for line in value.split(b"\n") if line.strip()] for value in values
    ]
    is_letter = np.frombuffer(words.texts.raw.translate(_LETTERS), bool)
    has_letter = np.logical_or.reduceat(is_letter, words.starts)
    doc_indices = get_parent_indices(words.counts)
    # Offset the word IDs per document so that words only match within the same document.
    doc_word_ids = doc_indices * len(vocab) + word_ids
    unique_ids, frequencies = np.unique(doc_word_ids, return_counts=True)
    top_word_count = np.zeros(len(text), np.int64)
    np.maximum.at(top_word_count, unique_ids // max(len(vocab), 1), frequencies)
    return (
        words.counts,
        *(
            histograms[:, byte_class].sum(axis=1)
            for byte_class in _BYTE_CLASSES.values()
        ),
        [len(lines) for lines in lines_by_doc],
        [len(lines) - len(set(lines)) for lines in lines_by_doc],
        words.count_covered(
            _find_repeated_windows(words, doc_word_ids), _REPEAT_WINDOW
        ),
        np.bincount(doc_indices[has_letter], minlength=len(text)),
        top_word_count,
    )


def _find_repeated_windows(words: WordIndex, word_ids: np.ndarray) -> np.ndarray:
    _, window_starts = words.windows(_REPEAT_WINDOW)
    hashes = hash_windows(
        word_ids.view(np.uint64), window_starts, range(_REPEAT_WINDOW)
    )
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    return window_starts[
        np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    ]

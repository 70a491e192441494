import re
from collections import Counter

from pyspark.sql.functions import avg, col

from tests.llm.corpora import documents, generate_text, split_words
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.quality_rules import (
    RULES,
    Policy,
    Rule,
    compute_rule_ablations,
    build_rule_ledger,
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_query_matches_brute_force(spark, corpus, texts):
    classified_df = queries.rule_verdicts(spark, corpus)
    expected = [(doc_id, *brute_force_metrics(text)) for doc_id, text in texts]
    assert_same_rows(classified_df.drop("kept", "failures"), expected)
    assert classified_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_current_policy_agrees_with_labels(spark, typical_dir):
    labels_df = queries.read_text_table(spark, typical_dir, "labels")
    classified_df = queries.rule_verdicts(spark, typical_dir).join(labels_df, "doc_id")
    retention_rates = dict(
        to_rows(classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[0] < 0.05
    assert (
        classified_df.filter("quality = 1 AND NOT base_failed AND NOT kept").count()
        <= 1
    )


def test_each_rule_violation_sets_its_own_failure_bit(spark):
    # The low-quality samples are created by corrupting synthetic text.
    clean_text = generate_text("good", 60)
    invalid_texts = {
        "too_short": generate_text("short", 19),
        "repeated_passages": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", "## "),
        "shouting": clean_text.upper(),
        "few_real_words": clean_text.replace("a ", "a -- ++ == "),
        "many_digits": clean_text.replace(" ", "123 "),
        "repeated_lines": clean_text.replace("a ", "a\nread more\n"),
    }
    ledger_df = build_rule_ledger(
        documents(spark, enumerate([clean_text, *invalid_texts.values()]))
    )
    rule_masks = {rule.name: 1 << rule.bit for rule in RULES}
    assert_same_rows(
        ledger_df.select("doc_id", "failures"),
        enumerate([0, *map(rule_masks.get, invalid_texts)]),
    )


def test_ablations_require_only_failure_bitmasks(spark):
    rules = [Rule(0, "a", "false"), Rule(1, "b", "false"), Rule(40, "c", "false")]
    a, b, c = 1, 2, 1 << 40
    ledger_df = spark.createDataFrame([0, a, a, a | b, b, b | c, b | c], "bigint").toDF(
        "failures"
    )
    policies = [Policy("old", ("a",)), Policy("new", ("a",), ("b", "c"), tolerated=1)]
    assert_same_rows(
        compute_rule_ablations(ledger_df, policies, rules),
        [
            ("old", "a", 4, 3, 3, 0, a),
            ("old", "b", 4, 4, 0, 3, b),
            ("old", "c", 4, 2, 0, 2, b | c),
            ("new", "a", 2, 3, 3, 0, a),
            ("new", "b", 2, 4, 2, 1, b),
            ("new", "c", 2, 2, 2, 0, b | c),
        ],
    )

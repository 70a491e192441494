import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, lower, generate_text, split_words
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.context_tree import add_code_lengths
from tickerlake.llm.feature_sums import HOT_FEATURES_SETTING


def iter_bit_contexts(text, depth):
    """Yield (bit prefix, (byte context, bit)) for each bit of the text and its end marker."""
    padded_bytes = b"\xff" * depth + (text or "").encode() + b"\xff"
    for offset in range(depth, len(padded_bytes)):
        bits = f"{padded_bytes[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], (
                padded_bytes[offset - depth : offset][::-1],
                bits[bit_index],
            )


def weighted_probability(events) -> Fraction:
    """Compute the context tree weighting (CTW) probability recursively, in exact arithmetic."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_estimate
    return (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2


@pytest.mark.parametrize("depth, n_hot", [(0, 1000), (2, 0), (4, 10)])
def test_scores_match_reference_implementation(spark, configure, depth, n_hot):
    configure({HOT_FEATURES_SETTING: n_hot})
    training_texts = [
        (1, "abracadabra abracadabra"),
        (2, "ça va"),
        (2, "ça va"),
        (3, None),
    ]
    held_out_texts = [(7, "cadabra ça xyz"), (8, ""), (None, "abra")]
    events_by_prefix = defaultdict(list)
    for _, text in training_texts:
        for prefix, event in iter_bit_contexts(text, depth):
            events_by_prefix[prefix].append(event)

    def score(text) -> float:
        ratios = (
            weighted_probability([*events_by_prefix[prefix], event])
            / weighted_probability(events_by_prefix[prefix])
            for prefix, event in iter_bit_contexts(text, depth)
        )
        return sum(map(math.log10, ratios))

    scored_df = add_code_lengths(
        documents(spark, training_texts + held_out_texts), col("doc_id") < 5, depth
    )
    expected = [
        (doc_id, score(text)) for doc_id, text in training_texts + held_out_texts
    ]
    assert_same_rows(scored_df.select("doc_id", "log10_probability"), expected)


def test_held_out_text_compresses_better_than_reversed_text(spark):
    texts = [(n, generate_text(n, 300)) for n in range(21)] + [
        (21, generate_text(20, 300)[::-1])
    ]
    scored_df = add_code_lengths(documents(spark, texts), col("doc_id") < 20)
    bits_per_byte = dict(to_rows(scored_df.select("doc_id", "bits_per_byte")))
    assert bits_per_byte[20] < 2 < 6 < bits_per_byte[21]


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    scored_df = add_code_lengths(documents(spark, [(1, "né")]), lit(False), depth=1)
    assert_same_rows(scored_df.select("n_bytes", "bits_per_byte"), [(4, 8.0)])


def test_unigram_baseline_matches_brute_force(spark, corpus, texts):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
            [*split_words(lower(text)), None],
        )
        for doc_id, text in texts
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            True,
        )
        for doc_id, held_out, tokens in rows
    ]
    scored_df = queries.language_model_scores(spark, corpus).drop("bits_per_byte")
    assert_same_rows(
        scored_df.withColumn("score", col("score").between(-1e9, -1e-9)), expected
    )

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import documents, generate_text, split_words
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.feature_sums import HOT_FEATURES_SETTING
from tickerlake.llm.kneser_ney import add_perplexities, train_kneser_ney
from tickerlake.llm.quality_classifier import classify_quality


class ReferenceKneserNey:
    """Recursive reference implementation of the modified Kneser-Ney language model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[size] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = ["<s>"] * (self.order - 1) + split_words(text) + ["</s>"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers.get(ngram[:-1])
        if not next_word_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.ngrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize("order, n_hot", [(1, 100_000), (2, 0), (3, 500)])
def test_perplexities_match_reference_implementation(spark, configure, order, n_hot):
    configure({HOT_FEATURES_SETTING: n_hot})
    training_texts = [generate_text(n, 200) for n in range(20)] + [
        None,
        "kaka\t kalo\n",
    ]
    reference = ReferenceKneserNey(training_texts, order)
    context = ("kaka", "kalo")[: order - 1]
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    texts = [
        (1, training_texts[0]),
        (2, generate_text("new", 80)),
        (3, "?? kaka Kaka !!"),
        (4, ""),
        (None, None),
    ]
    texts += texts[1:3]
    model = train_kneser_ney(documents(spark, enumerate(training_texts)), order)
    scored_df = add_perplexities(documents(spark, texts), model, passes=order)
    expected = [
        (doc_id, len(split_words(text)) + 1, reference.perplexity(text))
        for doc_id, text in texts
    ]
    assert_same_rows(scored_df.select("doc_id", "n_tokens", "perplexity"), expected)


def test_separates_high_and_low_quality_held_out_documents(spark, typical_dir):
    docs, labels_df = (
        queries.read_text_table(spark, typical_dir, name)
        for name in ("documents", "labels")
    )
    classified_df = classify_quality(
        docs, labels_df.filter("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = classified_df.join(
        labels_df.filter("quality = 0 OR doc_id % 3 = 0"), "doc_id"
    )
    retention_rates = dict(
        to_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.4


def test_uses_per_language_thresholds_with_global_fallback(spark):
    simple_texts = [
        (n, " ".join(word[:2] for word in split_words(generate_text(n, 99))))
        for n in range(0, 80, 2)
    ]
    varied_texts = [(n, generate_text(n, 99)) for n in range(1, 80, 2)]
    docs = documents(
        spark,
        [*simple_texts, *varied_texts, (100, generate_text(100, 99))],
        ("plain", "varied"),
    )
    docs = docs.union(
        documents(
            spark, [(102, generate_text(100, 99)), (103, "x y z")], (None, "rare")
        )
    )
    classified_df = classify_quality(docs, docs.filter("doc_id < 100"))
    assert sorted(to_rows(classified_df.filter("NOT kept").select("doc_id"))) == [
        (100,),
        (103,),
    ]


def test_keeps_all_rows_without_trusted_documents(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    classified_df = classify_quality(docs, docs.limit(0))
    assert_same_rows(classified_df.select("threshold", "kept"), [(None, True)] * 2)


def test_classifies_every_row(spark, corpus, texts):
    classified_df = queries.perplexity_verdicts(spark, corpus)
    classified_df = classified_df.filter("perplexity >= 1 AND kept IS NOT NULL")
    expected = [(doc_id, len(split_words(text)) + 1) for doc_id, text in texts]
    assert_same_rows(classified_df.select("doc_id", "n_tokens"), expected)

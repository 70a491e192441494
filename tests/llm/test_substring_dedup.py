import hashlib
import random

import pytest

from tests.llm.corpora import documents, generate_text, split_words
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.substring_dedup import difference_cover, remove_repeated_passages


def brute_force_substring_dedup(texts, window):
    """Yield (doc_id, words, retained words) per document. `texts` must already be sorted."""
    first_occurrences = {}
    for doc_id, text in texts:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            occurrence = doc_id, text, start
            if (
                first_occurrences.setdefault(
                    tuple(words[start : start + window]), occurrence
                )
                != occurrence
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, words, [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_query_matches_brute_force(spark, corpus, texts):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, words, kept_words in brute_force_substring_dedup(texts, 20)
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize("window, period", [(14, 7), (13, 13), (12, 1), (15, 10)])
def test_finds_all_duplicates_for_any_period(spark, window, period):
    rng = random.Random(window)
    texts = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    result_df = remove_repeated_passages(documents(spark, texts), window, period)
    actual = [
        split_words(kept_text)
        for _, kept_text in sorted(to_rows(result_df.select("doc_id", "kept_text")))
    ]
    assert actual == [
        kept_words for _, _, kept_words in brute_force_substring_dedup(texts, window)
    ]


def test_removes_duplicates_at_every_offset_and_preserves_whitespace(spark):
    passage = generate_text("passage", 20)
    texts = [(n, f"w{n}\t" * n + f"{passage} end{n}\n") for n in range(14)] + [
        (14, None)
    ]
    expected = [
        texts[0],
        *((n, f"w{n}\t" * n + f"end{n}\n") for n in range(1, 14)),
        (14, None),
    ]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert_same_rows(result_df.select("doc_id", "kept_text"), expected)


def test_difference_cover_generates_all_residues():
    for period in range(1, 100):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 2 and max(cover) < period

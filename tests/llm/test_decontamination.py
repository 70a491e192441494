import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    documents,
    lower,
    make_edge_case_texts,
    generate_text,
)
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.decontamination import decontaminate, find_contamination
from tickerlake.llm.suffix_automaton import AutomatonMatcher, build_automaton

ITEMS_SCHEMA = "item_id bigint, text string"


def normalise_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalise_words(text)
        size = min(len(words), 10)
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, text in texts:
        words = normalise_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_query_matches_brute_force(spark, corpus, texts):
    items = to_rows(
        queries.read_text_table(spark, corpus, "benchmark").select("item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(texts, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, corpus), expected)


def test_sharded_benchmark_matches_brute_force(spark):
    docs = documents(spark, make_edge_case_texts())
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, ITEMS_SCHEMA)
    contamination_df = find_contamination(docs, benchmark_df, shard_bytes=100)
    expected = brute_force_contamination(make_edge_case_texts(), BENCHMARK_ITEMS)
    assert_same_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_matches_by_length_or_coverage_and_preserves_clean_text(spark):
    item = generate_text("item", 14)
    filler = "Some  clean\ttext, " * 6
    benchmark_df = spark.createDataFrame([(1, item), (2, "a b c d")], ITEMS_SCHEMA)
    texts = [f"{filler}{item}. End", f"{filler}B c d!", f"{filler}c d", item, None]
    cleaned_df = decontaminate(
        documents(spark, enumerate(texts)), benchmark_df, min_coverage=0.75
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "kept_text", "longest_match"),
        [(0, f"{filler}End", 14), (1, filler, 3), (2, f"{filler}c d", 0), (4, None, 0)],
    )


def test_empty_benchmark_yields_no_matches(spark):
    contamination_df = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert_same_rows(
        contamination_df.select("n_words", "n_hit", "item_ids"), [(2, 0, [])]
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    matcher = AutomatonMatcher(
        build_automaton([item.encode() for item in items], [2] * len(items))
    )
    for end, (state, match_length) in enumerate(matcher.stream(text.encode()), start=1):
        suffixes = [text[start:end] for start in range(end)]
        assert match_length == sum(
            any(suffix in item for item in items) for suffix in suffixes
        )
        expected_matches = {
            (2, n) for n, item in enumerate(items) if end > 1 and suffixes[-2] in item
        }
        assert set(matcher.windows(state, match_length)) == expected_matches

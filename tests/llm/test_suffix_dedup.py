import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pyarrow as pa
import pytest

from tests.llm.corpora import documents
from tests.support.compare import assert_same_rows
from tickerlake.llm import queries
from tickerlake.llm.suffix_array import sort_suffixes
from tickerlake.llm.suffix_dedup import remove_repeated_bytes
from tickerlake.llm.texts import TextBuffer


def brute_force_suffix_dedup(texts, length):
    """Yield (doc_id, original bytes, retained bytes, removed span count) per document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    substring_counts = Counter(
        raw[i : i + length] for _, raw in texts for i in range(len(raw) - length + 1)
    )
    for doc_id, raw in texts:
        keep_mask = bytearray([1]) * len(raw)
        for i in range(len(raw) - length + 1):
            if substring_counts[raw[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        yield doc_id, raw, bytes(compress(raw, keep_mask)), len(
            re.findall(b"\0+", keep_mask)
        )


def test_query_matches_brute_force(spark, corpus, texts):
    expected = [
        (
            doc_id,
            len(raw),
            len(raw) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, raw, kept_bytes, n_spans in brute_force_suffix_dedup(texts, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, corpus), expected)


@pytest.mark.parametrize("bucket_pieces", [1024, 2])
def test_splitting_skewed_buckets_does_not_change_result(spark, bucket_pieces):
    rng = random.Random(1)
    texts = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(120)]
    result_df = remove_repeated_bytes(documents(spark, texts), 17, bucket_pieces)
    expected = [
        (doc_id, kept_bytes)
        for doc_id, _, kept_bytes, _ in brute_force_suffix_dedup(texts, 17)
    ]
    assert_same_rows(result_df.select("doc_id", "kept_bytes"), expected)


def test_matches_require_minimum_length_within_one_document(spark):
    shared = "".join(random.Random(2).choices("abcdefgh", k=200))
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"({shared[:199]})",
        shared[:100],
        shared[100:],
    ]
    result_df = remove_repeated_bytes(documents(spark, enumerate(texts)).coalesce(1))
    full_match_spans = [{"start": 1, "stop": 201}]
    expected = enumerate([full_match_spans, full_match_spans, [], [], []])
    assert_same_rows(result_df.select("doc_id", "removed_spans"), expected)


@pytest.mark.parametrize("alphabet", [b"a", b"\0\1", b"abcdefgh"])
def test_sorts_suffixes_by_prefix(alphabet):
    block = bytes(random.Random(3).choices(alphabet, k=30_000))
    text_buffer = TextBuffer(pa.array([block, block[100:], block[::-1]]))
    suffix_array = sort_suffixes(text_buffer.eights(), 100).tolist()
    assert sorted(suffix_array) == list(range(len(text_buffer.raw)))
    prefixes = [text_buffer.raw[offset : offset + 100] for offset in suffix_array]
    assert prefixes == sorted(prefixes)

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import documents, lower, generate_text, split_words
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.bit_slices import label_connected_components
from tickerlake.llm.simhash import drop_near_duplicates, find_spanning_edges
from tickerlake.operators.graphs import connected_components


def fingerprint(text) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, radius) -> dict[int, set[int]]:
    clusters = {value: {value} for value in fingerprints}
    for left in clusters:
        for right in clusters:
            if (
                (left ^ right) % 2**64
            ).bit_count() <= radius and right not in clusters[left]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return clusters


def make_clustered_fingerprints(seed, n: int, max_bit_flips: int) -> list[int]:
    rng, values = random.Random(seed), set()
    centres = [rng.getrandbits(64) for _ in range(6)]
    while len(values) < n:
        flipped_bits = rng.sample(range(64), rng.randint(0, max_bit_flips))
        values.add(rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits))
    return list(values)


def test_query_matches_brute_force(spark, corpus, texts):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    clusters = brute_force_clusters([value for _, value in fingerprints], 3)

    def get_min_doc_id(value):
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in clusters[value] and doc_id is not None
        )
        return min(ids, default=None)

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_components_match_brute_force(radius):
    values = make_clustered_fingerprints(radius, 400, radius + 3)
    expected = []
    bucket_ends = []
    for start, end in [(0, 1), (1, 64), (64, 67), (67, 400)]:
        clusters = brute_force_clusters(values[start:end], radius)
        expected += [
            min(map(values.index, clusters[value])) for value in values[start:end]
        ]
        bucket_ends += [end] * (end - start)
    assert (
        label_connected_components(
            np.array(values, np.uint64), np.array(bucket_ends), radius
        ).tolist()
        == expected
    )


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    values = [value - 2**63 for value in make_clustered_fingerprints("tiles", 500, 5)]
    edges_df = find_spanning_edges(
        spark.createDataFrame(values, "bigint").toDF("fingerprint"), 3, 8
    )
    roots = {
        value: min(members)
        for value, members in brute_force_clusters(values, 3).items()
    }
    expected = [(value, root) for value, root in roots.items() if value != root]
    assert_same_rows(connected_components(edges_df), expected)


def test_keeps_one_document_per_cluster(spark):
    base_text = generate_text("story", 3000)
    unique_text = generate_text("other", 50)
    texts = [
        (3, base_text),
        (3, base_text),
        (4, base_text + " more"),
        (None, base_text),
        (None, unique_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*texts, (7, None), (8, " ")])
    )
    assert sorted(to_rows(deduplicated_df.select("doc_id", "text")), key=str) == [
        (3, base_text),
        (7, None),
        (None, unique_text),
    ]

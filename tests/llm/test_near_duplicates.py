import random
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pharmaloom.llm import near_duplicates, queries
from pharmaloom.llm.near_duplicates import (
    Pigeonring,
    drop_near_duplicates,
    build_similarity_edges,
)
from pharmaloom.operators.frames import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    make_texts_df,
)
from tests.support import assert_rows_equal


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def find_component_ids(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(n_nodes)))


def flip_bits(fingerprint: int, bits: list[int]) -> int:
    return reduce(lambda acc, bit: acc ^ 1 << bit, bits, fingerprint)


@pytest.mark.parametrize(
    "ring",
    [
        Pigeonring(),
        Pigeonring(3, 4, 1),
        Pigeonring(3, 7, 6),
        Pigeonring(2, 5, 5),
        Pigeonring(0),
    ],
)
def test_pigeonring_filter_has_no_false_negatives(ring):
    distances = range(ring.max_distance + 1)
    differences = [
        flip_bits(0, bits)
        for distance in distances
        for bits in combinations(range(64), distance)
    ]
    differences = np.array(differences, np.uint64)
    is_candidate = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        passes = differences & mask == 0
        for length, chains in enumerate(ring.chains(), 1):
            passes &= np.bitwise_count(differences & chains[start]) <= ring.budget(
                length
            )
        is_candidate |= passes
    assert is_candidate.all()


def test_default_keys_are_twice_as_wide_as_pigeonhole_keys():
    assert [mask.bit_count() for _, mask in Pigeonring().keys()] == [32] * 24


@pytest.mark.parametrize("max_bucket", [5000, 60])
def test_similarity_edges_yield_same_components_as_all_pairs(
    spark, monkeypatch, max_bucket
):
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    dense_cluster = {
        flip_bits(centre, rng.sample(range(5, 27), rng.randint(1, 9)))
        for _ in range(900)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(
            flip_bits(chain[-1], rng.sample(range(64), rng.choice([2, 3, 3, 3, 4])))
        )
    fingerprints = sorted(dense_cluster | set(chain))
    signed_fingerprints = np.array(fingerprints, np.uint64).astype(np.int64).tolist()

    max_bucket_sizes = []
    original_fan_out = near_duplicates.fan_out

    def fan_out_spy(entries, key):
        max_bucket_sizes.append(
            entries.groupBy(key).count().agg({"count": "max"}).first()[0]
        )
        return original_fan_out(entries, key)

    monkeypatch.setattr(near_duplicates, "fan_out", fan_out_spy)
    fingerprints_df = literal_table(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    edges = (
        build_similarity_edges(fingerprints_df, Pigeonring(max_bucket=max_bucket))
        .distinct()
        .collect()
    )
    node_ids = {fingerprint: i for i, fingerprint in enumerate(signed_fingerprints)}
    component_ids = find_component_ids(
        len(fingerprints), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert component_ids == find_component_ids(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, 3)
    )
    assert (
        max_bucket_sizes[0] <= max_bucket
        and 50 < len(set(component_ids)) < len(fingerprints) - 300
    )


def test_groups_match_brute_force(spark, tmp_path):
    variants = [
        generate_text(seed, 900 + 4 * step)
        for seed in range(10, 14)
        for step in range(25)
    ]
    texts = [*variants, *EDGE_CASE_TEXTS, *[generate_text(2).upper()] * 50]
    random.Random(9).shuffle(texts)
    make_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_simhash, texts))
    groups = find_component_ids(len(texts), find_near_duplicate_pairs(fingerprints, 3))
    assert len(set(groups)) < len(set(fingerprints)) - 20
    assert_rows_equal(
        queries.near_duplicate_groups(spark, str(tmp_path)),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
            for doc_id in range(len(texts))
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, at_scale):
    docs = make_edge_case_documents(spark)
    expected = {}
    for row in sorted(
        docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0)
    ):
        expected.setdefault(plain_simhash(row.text), row)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(map(str, deduplicated_df.collect())) == sorted(
        map(str, expected.values())
    )


def test_rejects_settings_that_would_miss_edges():
    for settings in ({"n_segments": 3}, {"key_chain": 9}, {"max_bucket": 7}):
        with pytest.raises(ValueError):
            Pigeonring(**settings)

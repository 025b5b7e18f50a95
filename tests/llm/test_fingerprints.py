import random
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import col

from pharmaloom.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from pharmaloom.operators.frames import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    make_texts_df,
    words_of,
)


def generalised_jaccard(left: str, right: str, term_words: int) -> float:
    left_counts, right_counts = (
        Counter(zip(*(words_of(text)[shift:] for shift in range(term_words))))
        for text in (left, right)
    )
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


@pytest.mark.parametrize("term_words", [1, 2])
def test_collision_rate_approximates_generalised_jaccard(spark, term_words):
    rng, n_samples = random.Random(3), 4000
    pairs = [
        ("a " * 31, "a " * 11),
        ("a a a b", "a b b b"),
        ("a b", "c d"),
        ("a " * 5000, "a " * 4000),
    ]
    pairs += [
        (
            generate_text(seed, 300),
            generate_text(seed, 30 * seed) + " " + generate_text(-1, 50),
        )
        for seed in range(1, 9)
    ]
    pairs += [
        tuple(" ".join(rng.choices("abcde", k=k)) for k in (20, 60)) for _ in range(8)
    ]
    pairs_df = literal_table(spark, pairs, "left string, right string")
    for side in ("left", "right"):
        pairs_df = fingerprint_documents(
            pairs_df, n_samples, term_words, text=side, output=f"{side}_print"
        )
    rates_df = pairs_df.select(
        "left", "right", fingerprint_similarity("left_print", "right_print")
    )
    for left, right, rate in rates_df.collect():
        exact = generalised_jaccard(left, right, term_words)
        assert abs(rate - exact) <= 4 * sqrt(exact * (1 - exact) / n_samples)


def test_fingerprint_depends_only_on_document_text(spark):
    fingerprints = collect_sorted_by_id(
        fingerprint_documents(make_texts_df(spark, EDGE_CASE_TEXTS).coalesce(1)),
        "fingerprint",
    )
    repartitioned_df = make_texts_df(spark, EDGE_CASE_TEXTS).repartition(
        8, col("doc_id")
    )
    assert (
        collect_sorted_by_id(fingerprint_documents(repartitioned_df), "fingerprint")
        == fingerprints
    )
    assert fingerprints[:3] == [bytes(256)] * 3 and fingerprints[-1] == fingerprints[-2]
    assert len(set(map(bytes, fingerprints))) == len(EDGE_CASE_TEXTS) - 3


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = generate_text(5, 120_000)
    texts = [prefix, prefix + " tail" * 120_000, "Short", "short", "other"]
    fingerprints = collect_sorted_by_id(
        fingerprint_documents(make_texts_df(spark, texts), term_words=3), "fingerprint"
    )
    assert (
        fingerprints[0] != fingerprints[1]
        and fingerprints[2] == fingerprints[3] != fingerprints[4]
    )

import random
from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import col, lit

from pharmaloom.llm import quality_rules, queries
from pharmaloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_ngram_ratios,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_edge_case_documents,
    make_texts_df,
    words_of,
)
from tests.support import assert_rows_equal


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(10)
    fragments = [*"ab \n\n\t\r\0é💊#|", " a b ", "abcdefgh", "abcdefghijklmnop "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 250)) for n in range(1000)),
    ]
    docs = make_texts_df(spark, texts)
    rows = sorted(
        apply_quality_rules(docs, fit_ngram_ratios(docs, lit(False))).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == reference_counts(text)
        assert row.log_ratio == 0 and row.kept != row.base_failed


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdef"[n % 3 :], k=n)) for n in range(90)]
    ngrams = [[*words, *zip(words, words[1:])] for words in map(words_of, texts)]
    corpus_counts = Counter(term for terms in ngrams for term in terms)
    trusted_counts = Counter(term for terms in ngrams[2::3] for term in terms)
    scale = trusted_counts.total() / corpus_counts.total()
    log_ratios = {
        term: log((trusted_counts[term] + 5) / (n * scale + 5))
        for term, n in corpus_counts.items()
    }
    docs = make_texts_df(spark, texts)
    scored_df = apply_quality_rules(
        docs, fit_ngram_ratios(docs, col("doc_id") % 3 == 2)
    )
    expected = [
        sum(map(log_ratios.get, terms)) / max(len(terms), 1) for terms in ngrams
    ]
    assert collect_sorted_by_id(scored_df, "log_ratio") == pytest.approx(expected)


@pytest.mark.parametrize("max_sent_bytes", [0, 1000])
def test_mark_trusted_is_independent_of_broadcast_threshold(
    spark, at_scale, monkeypatch, max_sent_bytes
):
    monkeypatch.setattr(quality_rules, "MAX_SENT_BYTES", max_sent_bytes)
    trusted_df = spark.sql("SELECT explode(array(1L, 1L, 3L, 9L, null)) AS doc_id")
    flagged_df = quality_rules.mark_trusted(
        make_texts_df(spark, list("abcd")), trusted_df
    )
    assert collect_sorted_by_id(flagged_df, "is_trusted") == [False, True, False, True]


def test_mark_trusted_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MAX_SENT_BYTES", 0)
    monkeypatch.setattr(quality_rules, "FILTER_WORDS", 1)
    docs = make_edge_case_documents(spark).withColumn("_bits", lit("theirs"))
    flagged_df = quality_rules.mark_trusted(
        docs, spark.range(3, 3000, 3).toDF("doc_id")
    )
    expected = docs.selectExpr(
        "doc_id", "_bits", "(doc_id > 0 AND doc_id % 3 = 0) IS TRUE"
    )
    assert flagged_df.columns == [*docs.columns, "is_trusted"]
    assert_rows_equal(flagged_df.select("doc_id", "_bits", "is_trusted"), expected)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "FILTER_WORDS", 210)
    docs = spark.range(100_000).toDF("doc_id")
    candidates_df, unmatched_df = quality_rules.prefilter_by_keys(
        docs, docs.filter("doc_id < 1000"), "doc_id"
    )
    assert candidates_df.filter("doc_id < 1000").count() == 1000
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 3000


def test_log_ratio_drops_low_quality_documents_that_pass_base_rules(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    true_labels = dict(
        queries.read_labels(spark, corpus_dir).select("doc_id", "quality").collect()
    )
    texts = dict(
        queries.read_documents(spark, corpus_dir).select("doc_id", "text").collect()
    )
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in rows if row.base_failed)
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
    assert confusion_matrix[None, True] > 9 * confusion_matrix[None, False]

"""Queries that run each operator on a corpus directory with its production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and, for the quality jobs, ``labels.parquet`` (``doc_id``, ``quality``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from pharmaloom.functions.columns import holds
from pharmaloom.llm.columns import sanitize_text
from pharmaloom.llm.language_id import fit_language_model, identify_language
from pharmaloom.llm.mixing import Mixture, schedule_blocks, temperature_weights
from pharmaloom.llm.near_duplicates import Pigeonring, group_near_duplicates
from pharmaloom.llm.piece_tokenizer import encode_documents
from pharmaloom.llm.quality_classifier import (
    QualityModelSpec,
    fit_quality_model,
    score_quality,
)
from pharmaloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_ngram_ratios,
    mark_trusted,
)
from pharmaloom.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from pharmaloom.llm.sharding import assign_shards
from pharmaloom.storage.scratch import materialize

N_SHARDS = 24
SHINGLE_WORDS = 3
NEAR_DUPLICATE_CONFIG = Pigeonring(max_distance=3)

# Each shard record is a length-prefixed UTF-8 string.
RECORD_HEADER_BYTES = 8

# Sources are weighted by the square root of their character count and mixed in blocks of about a
# thousand tokens.
MIX_TEMPERATURE = 2.0
MIX_BLOCK_CHARS = 4096


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def is_held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents, excluded from training."""
    return holds(crc32(col("doc_id").cast("string")) % 3 == 1)


def n_chars() -> Column:
    return coalesce(length("text"), lit(0)).cast("long")


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a model trained on the ``labels`` outside the holdout set.

    The only metadata feature is the text's size class. Language and source are deliberately
    excluded so that the model does not penalise an entire language or source.
    """
    sized_docs = docs.withColumn(
        "size_class", floor(log2(octet_length(sanitize_text("text")) + 1))
    )
    spec = QualityModelSpec(metadata=("size_class",))
    return score_quality(
        sized_docs, fit_quality_model(sized_docs, labels.filter(~is_held_out()), spec)
    )


def production_mixture(sizes: DataFrame) -> Mixture:
    """Compute the target mixture weights from each document's ``source`` and ``n_chars``."""
    weights, other_weight = temperature_weights(sizes, MIX_TEMPERATURE, "n_chars")
    return Mixture(weights, other_weight, MIX_BLOCK_CHARS)


def with_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, token count and round-trip check result."""
    encoded = encode_documents(docs.select("doc_id", "text"), verify=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans.

    ``base_sha256`` hashes the spans detected by regex alone, so it is vocabulary-independent.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    regex_kinds = [kind for kind in PATTERNS if kind != RANDOM_KIND]
    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in PATTERNS
    }
    return find_secrets(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *(counts[kind] for kind in regex_kinds),
        sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        counts[RANDOM_KIND],
    )


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document and verify that its token ids decode to the original text."""
    return with_tokens(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality and flag the holdout set for evaluation."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = with_quality_scores(docs, read_labels(spark, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard assignment, with the size and checksum of its record.

    ``law`` names the measure the shards are balanced on. ``grown_shard``, a row's assignment after
    adding a shard, is null: with balanced row counts, adding a shard requires full resharding.
    """
    payload = coalesce("text", lit("")).cast("binary")
    records = read_documents(spark, folder).select(
        "doc_id",
        (length(payload).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(payload).alias("text_crc32"),
    )
    return assign_shards(records, N_SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language and flag the holdout set for evaluation."""
    docs = read_documents(spark, folder)
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the first document of its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, folder), SHINGLE_WORDS, NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document, using those labelled 1 as the trusted set."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    trusted = read_labels(spark, folder).filter(col("quality") == 1)
    scored = apply_quality_rules(
        docs, fit_ngram_ratios(mark_trusted(docs, trusted), "is_trusted")
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "log_ratio")


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each segment of each document to a slot in the mixing schedule."""
    docs = read_documents(spark, folder)
    sizes = materialize(docs.select("doc_id", "source", n_chars().alias("n_chars")))
    return schedule_blocks(sizes, production_mixture(sizes), "n_chars")

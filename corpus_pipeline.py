"""Five-stage pipeline that turns raw documents into token ids for a training data mix.

Each stage reads the full output of the previous stage and is written to Parquet before the next
one starts. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from pharmaloom.llm import queries
from pharmaloom.llm.columns import unpack_struct
from pharmaloom.llm.mixing import mix_sources
from pharmaloom.llm.near_duplicates import drop_near_duplicates
from pharmaloom.llm.secret_scan import redact_secrets
from pharmaloom.storage.files import (
    exists,
    publish,
    read_report,
    resolve_hadoop_path,
    write_report,
)
from pharmaloom.storage.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    rows = docs.select("doc_id", "text", struct("*").alias("doc"))
    scored = queries.with_quality_scores(rows, queries.read_labels(spark, sf_dir))
    return unpack_struct(scored.filter(col("predicted") == 1), "doc")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each near-duplicate cluster.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATE_CONFIG
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Documents without secrets are unchanged."""
    redacted = redact_secrets(docs.select("text", struct("*").alias("doc")))
    updated = (
        col("doc")
        .withField("text", col("text"))
        .withField("n_chars", queries.n_chars())
    )
    doc = when(col("n_secrets") > 0, updated).otherwise(col("doc"))
    return unpack_struct(redacted.select(doc.alias("doc")), "doc")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights, downsampling overrepresented ones."""
    rows = docs.select(
        "source", queries.n_chars().alias("n_chars"), struct("*").alias("doc")
    )
    return unpack_struct(
        mix_sources(rows, queries.production_mixture(rows), "n_chars"), "doc"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ids, verified by a round-trip decode. Null text has no tokens."""
    return queries.with_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a numbered directory under ``out_dir`` (default: a new scratch directory).
    Directories are published only once complete, so rerunning with the same ``out_dir`` resumes
    after the last completed stage. Raises ``ValueError`` if ``out_dir`` belongs to another corpus.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    _validate_same_corpus(spark, sf_dir, out_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{out_dir}/{number}-{name}"
        if not exists(spark, stage_dir):
            publish(spark, stage_dir, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(stage_dir)
    return docs


def _validate_same_corpus(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    corpus = resolve_hadoop_path(spark, sf_dir)[1].toString()
    marker_path = publish(
        spark,
        f"{out_dir}/_input",
        lambda path: write_report(spark, path, corpus=corpus),
    )
    if (recorded_corpus := read_report(spark, marker_path)["corpus"]) != corpus:
        raise ValueError(
            f"{out_dir} holds results for {recorded_corpus}, not for {corpus}"
        )

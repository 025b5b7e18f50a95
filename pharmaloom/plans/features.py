"""Feature engineering jobs for labelled rows: splitting, indexing, encoding and LIBSVM I/O."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline_outer,
    lit,
    regexp_extract,
    size,
    when,
)

from pharmaloom.catalogue.cohorts import (
    EXAMPLE_COLUMNS,
    MAX_CATEGORIES,
    N_POINT_FEATURES,
    PAIR_COLUMNS,
)
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.functions.vectors import one_hot_index, sparse_size
from pharmaloom.ml.encoding import (
    encode_one_hot,
    index_by_frequency,
    index_by_value,
    index_categorical_features,
)
from pharmaloom.ml.splits import SEED, split_rows
from pharmaloom.operators.joins import lookup
from pharmaloom.sources.libsvm import format_libsvm_line, parse_libsvm
from pharmaloom.sources.lines import read_lines
from pharmaloom.sources.rejects import accepted, quarantine
from pharmaloom.storage.scratch import materialize_if_needed
from pharmaloom.storage.tables import write_table


def split_train_test(
    spark: SparkSession, data: DataLocation, seed: int = SEED
) -> DataFrame:
    """Split the labelled rows into about 70% train and 30% test with a reproducible random split."""
    return split_rows(
        load(spark, data, "labelled_packs").select(*EXAMPLE_COLUMNS), seed=seed
    )


def index_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign each class a zero-based label index in descending order of frequency."""
    classes, _ = index_by_frequency(load(spark, data, "labelled_packs"), "class_id")
    return classes.select(
        "class_id", "n_rows", col("index").cast("int").alias("label_index")
    )


def one_hot(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode each labelled row's substance and write the vectors to ``features``.

    The stored vectors use compact indices. The result compares their size and active index with
    those of an encoding indexed by the raw substance code, to show how much wider that would be.
    """
    code = col("substance_code")
    labelled = (
        load(spark, data, "labelled_packs")
        .filter(code >= 0)
        .select("cip7", "class_id", code)
    )
    encoded = write_table(
        encode_one_hot(labelled, "substance_code"),
        f"{resolve_output_dir(spark, out_dir)}/features",
    )
    return encoded.withColumn("raw_size", labelled.agg(F.max(code)).scalar()).select(
        *labelled.columns,
        "raw_size",
        when(code < col("raw_size"), code).alias("raw_slot"),
        sparse_size("features").cast("long").alias("compact_size"),
        one_hot_index("features").cast("long").alias("compact_slot"),
    )


def export_libsvm(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Export the labelled rows in LIBSVM format, with one feature per substance.

    Writes the lines to ``points`` and the feature-to-substance mapping to ``feature_map``. Returns
    each distinct line with its count, computed from the written files.
    """
    folder = resolve_output_dir(spark, out_dir)
    labelled = load(spark, data, "labelled_packs").select(*PAIR_COLUMNS)
    feature_map = write_table(
        index_by_value(labelled, "substance_code", start=1), f"{folder}/feature_map"
    )
    points = lookup(labelled, feature_map, "substance_code", "inner")
    points.select(format_libsvm_line("class_id", ("index", lit(1)))).write.text(
        f"{folder}/points"
    )

    line_counts = (
        read_lines(spark, f"{folder}/points")
        .groupBy("line_text")
        .agg(count("*").alias("n_lines"))
        .withColumn("index", regexp_extract("line_text", " ([0-9]+):", 1).cast("long"))
    )
    return lookup(materialize_if_needed(line_counts), feature_map, "index").select(
        "line_text", "substance_code", "n_lines"
    )


def scan_libsvm(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    n_features: int = N_POINT_FEATURES,
) -> DataFrame:
    """List each LIBSVM point's non-zero features. Invalid lines are quarantined in ``rejects``."""
    parsed = parse_libsvm(load(spark, data, "svm_lines"), n_features)
    points = quarantine(parsed, f"{resolve_output_dir(spark, out_dir)}/rejects")
    entries = inline_outer(arrays_zip("slots", "values"))
    return points.select("label", entries, size("slots")).toDF(
        "label", "slot", "slot_value", "n_nonzero"
    )


def index_vector(
    spark: SparkSession,
    data: DataLocation,
    n_features: int = N_POINT_FEATURES,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Detect the categorical features of the LIBSVM points and index their categories."""
    points = accepted(parse_libsvm(load(spark, data, "svm_lines"), n_features))
    return index_categorical_features(points, n_features, max_categories)

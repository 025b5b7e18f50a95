"""Parse and format LIBSVM text: a label, then ``index:value`` pairs with ascending 1-based indexes.

Spark's built-in reader fails the job on the first malformed line; this one flags it for quarantine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    sort_array,
    substring_index,
    transform,
    trim,
    when,
)

from pharmaloom.functions.columns import ColumnOrName, as_column, holds
from pharmaloom.functions.text import full_match
from pharmaloom.functions.vectors import sparse_vector
from pharmaloom.operators.frames import with_columns_evaluated_once
from pharmaloom.sources.lines import read_lines

_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_POINT_PATTERN = f" *{_NUMBER_PATTERN}(?: +[0-9]+:{_NUMBER_PATTERN})*+ *"


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Read and parse the LIBSVM files at ``path``."""
    return parse_libsvm(read_lines(spark, path), n_features)


def parse_libsvm(lines: DataFrame, n_features: int) -> DataFrame:
    """Parse each line into a labeled point, setting ``record`` and ``reason`` if it is invalid.

    Blank and comment lines are skipped. Each point has a ``label`` and a sparse ``features``
    vector. ``slots`` and ``values`` hold the 0-based indexes and values of its non-zero features.
    """
    metadata_cols = [name for name in ("file_name",) if name in lines.columns]
    data_lines = lines.select(*metadata_cols, "line_text").filter(
        ~full_match("line_text", "(?s) *+(?:#.*+)?")
    )
    syntax_checked_df = with_columns_evaluated_once(
        data_lines,
        text=when(full_match("line_text", _POINT_PATTERN), trim("line_text")),
    )
    parsed_df = with_columns_evaluated_once(
        syntax_checked_df,
        label=substring_index("text", " ", 1).cast("double"),
        indexes=regexp_extract_all("text", lit(" ([0-9]+):")).try_cast("array<int>"),
        numbers=regexp_extract_all("text", lit(":([^ ]+)")).cast("array<double>"),
    )
    # Indexes that overflow 32 bits were cast to null. Removing nulls makes the comparison fail.
    padded_indexes = concat(array(lit(0)), "indexes", array(lit(n_features + 1)))
    has_valid_indexes = padded_indexes == sort_array(
        array_except(padded_indexes, array(lit(None).cast("int")))
    )
    infinities = array(lit(float("inf")), lit(float("-inf")))
    is_finite = ~arrays_overlap(array_append("numbers", col("label")), infinities)
    validated_df = with_columns_evaluated_once(
        parsed_df, valid=holds(has_valid_indexes & is_finite)
    )

    is_valid = col("valid")
    nonzero_indexes = F.filter("indexes", lambda _, i: col("numbers")[i] != 0)
    points = validated_df.select(
        *metadata_cols,
        # Adding zero normalizes -0.0 to 0.0.
        when(is_valid, col("label") + 0.0).alias("label"),
        when(is_valid, transform(nonzero_indexes, lambda index: index - 1)).alias(
            "slots"
        ),
        when(is_valid, array_remove("numbers", 0.0)).alias("values"),
        when(~is_valid, col("line_text")).alias("record"),
        when(~is_valid, "invalid_point").alias("reason"),
    )
    return with_features(points, n_features)


def with_features(points: DataFrame, n_features: int) -> DataFrame:
    """Add a sparse ``features`` vector built from ``slots`` and ``values``."""
    indexes = coalesce("slots", array().cast("array<int>"))
    values = coalesce("values", array().cast("array<double>"))
    return points.withColumn("features", sparse_vector(n_features, indexes, values))


def format_libsvm_line(
    label: ColumnOrName, *entries: tuple[ColumnOrName, ColumnOrName]
) -> Column:
    """Format a line from a label and ``(index, value)`` entries given in ascending index order."""
    formatted_entries = (
        concat_ws(":", *(as_column(part).cast("string") for part in entry))
        for entry in entries
    )
    return concat_ws(" ", as_column(label).cast("string"), *formatted_entries)

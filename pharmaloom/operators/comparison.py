"""Null-safe comparison of entire DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, lit

from pharmaloom.functions.columns import row_hash


def _tagged_union(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    if left_df.dtypes != right_df.dtypes:
        raise ValueError(
            f"The tables' columns differ: {left_df.dtypes} and {right_df.dtypes}"
        )
    return left_df.withColumn("_left", lit(True)).union(
        right_df.withColumn("_left", lit(False))
    )


def rows_only_in(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left_df`` that are not in ``right_df``.

    Unlike ``subtract``, this combines duplicate rows map-side before the shuffle.
    """
    flagged_df = (
        _tagged_union(left_df, right_df)
        .groupBy(*left_df.columns)
        .agg(bool_and("_left").alias("_only_left"))
    )
    return flagged_df.filter("_only_left").select(*left_df.columns)


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows, including duplicate counts.

    Compares row counts and two sums of 64-bit row hashes to avoid shuffling the rows.
    """
    hash_sums = (
        F.sum(row_hash(left_df.columns, seed).cast("decimal(38,0)")) for seed in (1, 2)
    )
    checksums = (
        _tagged_union(left_df, right_df)
        .groupBy("_left")
        .agg(count("*"), *hash_sums)
        .collect()
    )
    checksums_by_side = {row[0]: row[1:] for row in checksums}
    return checksums_by_side.get(True) == checksums_by_side.get(False)

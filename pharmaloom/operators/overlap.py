"""Key overlap between tables, computed with aggregations instead of joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from pharmaloom.functions.columns import explode_structs, record, total
from pharmaloom.operators.frames import union_all


def key_counts(**key_tables: DataFrame) -> DataFrame:
    """Return one row per ``key``, including null, with its count in each single-column table."""
    tagged = union_all(
        table.toDF("key").withColumn("source", lit(index))
        for index, table in enumerate(key_tables.values())
    )
    return tagged.groupBy("key").agg(
        *(
            count_if(col("source") == index).alias(name)
            for index, name in enumerate(key_tables)
        )
    )


def compute_key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count keys and rows by ``side``: ``left_only``, ``shared``, ``right_only`` and ``no_id``."""
    counts = key_counts(left_rows=left.select(key), right_rows=right.select(key))
    has_key = col("key").isNotNull()
    in_left = col("left_rows") > 0
    in_right = col("right_rows") > 0
    side_conditions = {
        "left_only": has_key & ~in_right,
        "shared": has_key & in_left & in_right,
        "right_only": has_key & ~in_left,
        "no_id": ~has_key,
    }
    return counts.select(
        explode_structs(
            record(
                side=side,
                n_ids=count_if(condition & has_key),
                left_rows=total("left_rows", condition),
                right_rows=total("right_rows", condition),
            )
            for side, condition in side_conditions.items()
        )
    )


def compute_join_overlap(
    counts: DataFrame, join_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Summarize key overlap for each named (left, right) pair of :func:`key_counts` columns.

    ``lost_rows`` counts the left rows that an inner join would drop.
    """
    has_key = col("key").isNotNull()
    summaries = []
    for name, (left, right) in join_pairs.items():
        in_left = has_key & (col(left) > 0)
        in_right = has_key & (col(right) > 0)
        summaries.append(
            record(
                link_name=name,
                left_only=count_if(in_left & ~in_right),
                shared_keys=count_if(in_left & in_right),
                right_only=count_if(in_right & ~in_left),
                lost_rows=total(left, ~in_right),
            )
        )
    return counts.select(explode_structs(summaries))


def find_conflicting_keys(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the keys, as ``code``, that map to more than one distinct value, ignoring nulls."""
    return (
        df.na.drop(subset=[key, value_col])
        .groupBy(col(key).alias("code"))
        .agg(count_distinct(value_col).alias("n_values"), count("*").alias("n_rows"))
        .filter(col("n_values") > 1)
    )

"""Normalize a wide table into entity tables and a bridge table, and reconstruct it from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
)

from pharmaloom.functions.columns import row_hash
from pharmaloom.operators.comparison import has_same_rows
from pharmaloom.operators.joins import lookup, join_lookup_tables
from pharmaloom.storage.scratch import materialize
from pharmaloom.storage.tables import write_table

ID_BITS = 63


def normalize(
    wide_df: DataFrame, entities: Mapping[str, Sequence[str]], folder: str
) -> DataFrame:
    """Write one table per entity and a ``bridge`` table, then return them joined back together.

    An entity is a distinct combination of its columns, with nulls treated as equal. The bridge has
    one row per input row, with the entity IDs and the remaining columns. Raises ``ValueError`` if
    the written tables do not reproduce the input.

    ``<entity>_id`` is a hash-based surrogate key, so it is stable across runs and the bridge needs
    no shuffle. Among billions of entities a few hashes collide; those get unique negative IDs.
    """
    bridge_df, entity_tables = wide_df, {}
    for name, columns in entities.items():
        id_column = f"{name}_id"
        entity_tables[id_column] = write_table(
            _build_entity_table(wide_df, columns, id_column), f"{folder}/{name}"
        )
        bridge_df = _with_entity_id(
            bridge_df, entity_tables[id_column], columns, id_column
        )
    entity_columns = {column for columns in entities.values() for column in columns}
    other_columns = [
        column for column in wide_df.columns if column not in entity_columns
    ]
    bridge_df = write_table(
        bridge_df.select(*entity_tables, *other_columns), f"{folder}/bridge"
    )

    rejoined_df = materialize(
        join_lookup_tables(bridge_df, entity_tables).select(
            *entity_tables, *wide_df.columns
        )
    )
    if not has_same_rows(wide_df, rejoined_df.select(*wide_df.columns)):
        raise ValueError(
            f"The tables in {folder} don't give back the table they were made from"
        )
    return rejoined_df


def _hash_id(columns: Sequence[str]) -> Column:
    return shiftrightunsigned(row_hash(columns), 64 - ID_BITS)


def _build_entity_table(
    wide_df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    hashed_df = (
        wide_df.select(*columns)
        .distinct()
        .select(_hash_id(columns).alias(id_column), *columns)
    )
    is_collision = count("*").over(Window.partitionBy(id_column)) > 1
    fallback_id = -1 - monotonically_increasing_id()
    return hashed_df.withColumn(
        id_column, when(is_collision, fallback_id).otherwise(col(id_column))
    )


def _with_entity_id(
    df: DataFrame, entity_df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    collisions_df = entity_df.filter(col(id_column) < 0)
    if collisions_df.count() == 0:
        return df.withColumn(id_column, _hash_id(columns))
    # A struct join key is null-safe because null fields compare as equal.
    join_key = struct(*columns).alias("_entity")
    joined_df = lookup(
        df.select("*", join_key), collisions_df.select(join_key, id_column), "_entity"
    )
    return joined_df.withColumn(id_column, coalesce(id_column, _hash_id(columns))).drop(
        "_entity"
    )

"""Build tables from a graph of RDF statements (``subj``, ``pred``, ``obj``)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when
from pyspark.sql.types import StructType

from pharmaloom.functions.codes import extract_id
from pharmaloom.functions.columns import first_match
from pharmaloom.operators.joins import skew_join, lookup, rows_for_keys
from pharmaloom.storage.scratch import materialize


class Property(NamedTuple):
    """A mapping from a predicate to a column of its objects, or their IDs if ``as_id`` is set."""

    name: str
    predicate: str
    as_id: bool = False


def _property_name(properties: Sequence[Property]) -> Column:
    return first_match(
        (col("pred") == prop.predicate, prop.name) for prop in properties
    )


def _matches_any_property(properties: Iterable[Property]) -> Column:
    return col("pred").isin([prop.predicate for prop in properties])


def select_property_statements(
    triples: DataFrame, properties: Sequence[Property], key: str
) -> DataFrame:
    """Filter statements to ``properties``, adding ``property_name``, subject ID and ``obj_id``."""
    has_id = _matches_any_property(prop for prop in properties if prop.as_id)
    return triples.filter(_matches_any_property(properties)).withColumns(
        {
            "property_name": _property_name(properties),
            key: extract_id("subj"),
            "obj_id": when(has_id, extract_id("obj")),
        }
    )


def star_join_columns(properties: Sequence[Property], key: str) -> list[Column]:
    """Return only the columns a star join needs. ``property_name`` is null for other predicates."""
    has_id = _matches_any_property(prop for prop in properties if prop.as_id)
    return [
        extract_id("subj").alias(key),
        _property_name(properties).alias("property_name"),
        when(~has_id, col("obj")).alias("obj"),
        when(has_id, extract_id("obj")).alias("obj_id"),
    ]


def select_star_statements(
    triples: DataFrame, properties: Sequence[Property], key: str
) -> DataFrame:
    """Filter statements to ``properties`` and select the :func:`star_join_columns`."""
    return triples.filter(_matches_any_property(properties)).select(
        *star_join_columns(properties, key)
    )


def star_join(
    triples: DataFrame, properties: Sequence[Property], key: str
) -> DataFrame:
    """Join ``properties`` on subject ID, returning one row per combination of their statements.

    Subjects with the same ID are merged, IDs missing a property are dropped, and duplicates
    multiply. The graph is scanned once and materialized as a narrow table per property.
    """
    statements = select_star_statements(triples, properties, key)
    return join_properties(materialize(statements, ["property_name"]), properties, key)


def join_properties(
    statements: DataFrame, properties: Sequence[Property], key: str
) -> DataFrame:
    """Star-join stored :func:`select_star_statements` output partitioned by ``property_name``."""
    tables = [
        statements.filter(col("property_name") == prop.name).select(
            key, col("obj_id" if prop.as_id else "obj").alias(prop.name)
        )
        for prop in properties
    ]
    return skew_join(tables, key)


def star_join_schema(properties: Sequence[Property], key: str) -> StructType:
    """Return the output schema of a star join."""
    schema = StructType().add(key, "long")
    for prop in properties:
        schema.add(prop.name, "long" if prop.as_id else "string")
    return schema


def incremental_star_join(
    existing_df: DataFrame, new_df: DataFrame, properties: Sequence[Property], key: str
) -> DataFrame:
    """Return the rows that ``new_df`` adds to the star join of ``existing_df``.

    Both inputs hold :func:`select_star_statements` output. Each added row belongs to the delta term
    of its ``lead``, the first property for which it uses a new statement. Properties before the
    lead use only existing statements and those after it use all statements, so no existing row is
    recomputed. ``existing_df`` is bucketed by key, and only the new subjects' buckets are read.
    """
    n_properties = len(properties)
    property_index = first_match(
        (col("property_name") == prop.name, i) for i, prop in enumerate(properties)
    )
    is_new, lead = col("is_new"), col("lead")
    matched_existing = rows_for_keys(existing_df, new_df, key)
    statements = (
        matched_existing.withColumn("is_new", lit(False))
        .unionByName(
            new_df.select(*matched_existing.columns).withColumn("is_new", lit(True))
        )
        .withColumn("place", property_index)
    )
    # Most IDs have no existing statements, so their lead can only be the first property.
    existing_keys = matched_existing.select(
        key, lit(n_properties - 1).alias("last_lead")
    ).distinct()
    delta_terms = (
        lookup(statements, existing_keys, key)
        .withColumn("lead", explode(sequence(lit(0), coalesce("last_lead", lit(0)))))
        .filter((col("place") > lead) | (is_new == (col("place") == lead)))
        .select(
            (col(key) * n_properties + lead).alias(key),
            "property_name",
            "obj",
            "obj_id",
        )
    )
    # The lead is encoded in the join key, so a single star join computes all delta terms.
    joined = join_properties(
        materialize(delta_terms, ["property_name"]), properties, key
    )
    return joined.withColumn(key, expr(f"`{key}` DIV {n_properties}"))


def get_distinct_edges(triples: DataFrame, *predicates: str) -> list[DataFrame]:
    """Return the distinct ``subj`` and ``obj`` pairs for each predicate, using a single scan."""
    predicate_index = first_match(
        (col("pred") == iri, i) for i, iri in enumerate(predicates)
    )
    edges = triples.filter(col("pred").isin(*predicates)).select(
        "subj", "obj", predicate_index.alias("n")
    )
    distinct_edges = materialize(edges.distinct(), partition_by=["n"])
    return [
        distinct_edges.filter(col("n") == i).drop("n") for i in range(len(predicates))
    ]

"""Jobs that ingest the raw graph files: N-Triples exports and RDF/XML documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pharmaloom.catalogue.graph import PACK_PROPERTIES
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.operators.frames import run_concurrently
from pharmaloom.operators.triples import (
    Property,
    join_properties,
    star_join_columns,
    star_join,
)
from pharmaloom.sources.ntriples import (
    STATEMENT_COLUMNS,
    find_dropped_annotations,
    parse_ntriples,
    read_ntriples,
    write_ntriples,
)
from pharmaloom.sources.rdfxml import parse_rdfxml
from pharmaloom.sources.rejects import accepted, select_with_reject_columns, quarantine
from pharmaloom.storage.scratch import materialize
from pharmaloom.storage.tables import write_table_atomically, write_table_with_metrics


def scan_ntriples(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Parse an N-Triples export into statements. Invalid lines are quarantined in ``rejects``."""
    parsed = parse_ntriples(load(spark, data, "nt_lines"))
    statements = quarantine(parsed, f"{resolve_output_dir(spark, out_dir)}/rejects")
    return statements.select(*STATEMENT_COLUMNS)


def rdf_product_table(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    properties: Sequence[Property] = PACK_PROPERTIES,
) -> DataFrame:
    """Flatten an N-Triples export into pack code, name, holder, market class and unit code.

    Each pack has one row per combination of its property values. Invalid lines are quarantined in
    ``rejects``.
    """
    parsed = parse_ntriples(load(spark, data, "nt_lines"))
    projected = select_with_reject_columns(
        parsed, *star_join_columns(properties, "cip13")
    )
    filtered = projected.na.drop("all", subset=["property_name", "reason"])
    materialized = materialize(filtered, partition_by=["property_name"])
    statements = quarantine(
        materialized, f"{resolve_output_dir(spark, out_dir)}/rejects"
    )
    return join_properties(statements, properties, "cip13")


def rdfxml_to_triples(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Parse RDF/XML documents into statements and write them as N-Triples files to ``ntriples``.

    Malformed documents are quarantined in ``rejects``. The result preserves every language tag and
    datatype. Annotations that N-Triples can't represent are dropped from the files. The affected
    statements are written in full to the ``losses`` table, whose report records their count.
    """
    folder = resolve_output_dir(spark, out_dir)
    parsed = materialize(parse_rdfxml(load(spark, data, "rdfxml_docs")))
    statements = accepted(parsed).select(*STATEMENT_COLUMNS)
    run_concurrently(
        spark,
        lambda: quarantine(parsed, f"{folder}/rejects"),
        lambda: write_ntriples(statements, f"{folder}/ntriples"),
        lambda: write_table_with_metrics(
            find_dropped_annotations(statements), f"{folder}/losses"
        ),
    )
    return statements


def rdfxml_product_table(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    properties: Sequence[Property] = PACK_PROPERTIES,
) -> DataFrame:
    """Convert RDF/XML to N-Triples files, then build and write ``product_table`` from them."""
    folder = resolve_output_dir(spark, out_dir)
    rdfxml_to_triples(spark, data, folder)
    statements = accepted(
        read_ntriples(spark, f"{folder}/ntriples", relative_iris=True)
    )
    products = star_join(statements, properties, "cip13")
    return write_table_atomically(products, f"{folder}/product_table")

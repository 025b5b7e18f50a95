"""Test the RDF/XML jobs against a DOM-based reference parser."""

from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from pharmaloom.catalogue.definitions_sql import LABELS, PRODUCT_TABLE, SUBSTANCE_SETS
from pharmaloom.plans import graph_files, integration
from pharmaloom.plans.graph_files_sql import SCAN_NTRIPLES
from pharmaloom.plans.graph_tables_sql import PRODUCT_SHEET
from pharmaloom.plans.price_files_sql import PRICE_UPSERT
from tests import catalogues
from tests.support import assert_rows_equal


def get_child_elements(node: minidom.Node) -> list[minidom.Element]:
    return [child for child in node.childNodes if isinstance(child, minidom.Element)]


def parse_statements(document: str) -> list[tuple]:
    try:
        root = minidom.parseString(document).documentElement
    except ExpatError:
        return []
    statements = []
    for resource in (
        node for node in get_child_elements(root) if node.hasAttribute("rdf:about")
    ):
        for prop in (
            node
            for node in get_child_elements(resource)
            if not get_child_elements(node)
        ):
            attributes = dict(prop.attributes.items())
            text = "".join(
                node.data for node in prop.childNodes if isinstance(node, minidom.Text)
            )
            statements.append(
                (
                    resource.getAttribute("rdf:about"),
                    (prop.namespaceURI or "") + prop.localName,
                    attributes.get("rdf:resource", text),
                    "iri" if "rdf:resource" in attributes else "literal",
                    attributes.get("xml:lang"),
                    attributes.get("rdf:datatype"),
                )
            )
    return statements


@pytest.fixture
def statements(catalogue) -> list[tuple]:
    documents = catalogue.rows("SELECT xml_text FROM rdfxml_docs")
    return [
        statement
        for (document,) in documents
        for statement in parse_statements(document)
    ]


def test_rdfxml_to_triples_matches_reference_parser(spark, catalogue, statements):
    assert_rows_equal(
        graph_files.rdfxml_to_triples(spark, catalogue.folder), statements
    )


def test_rdfxml_product_table_matches_reference_sql(
    spark, catalogue, statements, tmp_path
):
    graph = catalogues.write(
        tmp_path, triples=[statement[:3] for statement in statements]
    )
    graph.assert_equal(
        graph_files.rdfxml_product_table(spark, catalogue.folder), PRODUCT_TABLE
    )


def test_pack_master_table_joins_all_sources(spark, catalogue, statements, tmp_path):
    all_triples = [
        *catalogue.rows("SELECT subj, pred, obj, lang FROM triples"),
        *catalogue.rows(f"SELECT subj, pred, obj, lang FROM ({SCAN_NTRIPLES})"),
        *((*statement[:3], statement[4]) for statement in statements),
    ]
    graph = catalogues.write(tmp_path, triples=all_triples)
    attributes_by_cip13 = {
        cip13: values[:4] for cip13, *values in graph.rows(PRODUCT_SHEET)
    }
    packs = catalogue.rows(
        f"""SELECT p.*, product, substances, class_ids FROM ({PRICE_UPSERT}) p
        LEFT JOIN (SELECT cis, min(product) AS product FROM products GROUP BY cis) USING (cis)
        LEFT JOIN {SUBSTANCE_SETS} USING (cis)
        LEFT JOIN (SELECT cip7, string_agg(class_id::VARCHAR, ',' ORDER BY class_id) AS class_ids
            FROM (SELECT DISTINCT * FROM {LABELS}) GROUP BY cip7) USING (cip7)"""
    )
    assert_rows_equal(
        integration.pack_master_table(spark, catalogue.folder),
        [(*pack, *attributes_by_cip13.get(pack[2], [None] * 4)) for pack in packs],
    )

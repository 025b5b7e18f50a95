"""Parse flat RDF/XML: resources directly under the root, each with one child element per property.

Spark's XML reader neither resolves namespaces nor checks that a document is well-formed, so each
task runs Python's expat over its Arrow batches of documents. A first pass validates the document
and a second emits its statements in batches. Each document is loaded fully into memory, so it must
be under 2 GB.
"""

import sys
from collections.abc import Iterator
from itertools import islice
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pharmaloom.sources.ntriples import STATEMENT_COLUMNS

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTPUT_COLUMNS = (*STATEMENT_COLUMNS, "file_name", "record", "reason")
_ROWS_PER_BATCH = 20_000
_CHUNK_SIZE = 1 << 20

# Expat joins the namespace, local name and prefix with this character, which is illegal in XML.
_SEPARATOR = "\x01"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at or under ``path`` as ``doc_id`` and ``xml_text``, without decoding it."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(col("path").alias("doc_id"), col("content").alias("xml_text"))


def parse_rdfxml(documents: DataFrame) -> DataFrame:
    """Return one statement per property of each resource that has ``rdf:about``.

    Properties with child elements are skipped. A malformed document produces a single reject row
    with its ID as ``file_name``, its text as ``record`` and a ``reason``.
    """
    xml_df = documents.select(col("doc_id").cast("string"), "xml_text")
    # Parsing costs far more than a shuffle, so repartition if there are fewer files than cores.
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    if 0 < len(documents.inputFiles()) < n_cores:
        xml_df = xml_df.repartition(n_cores, "doc_id")
    return xml_df.mapInArrow(
        _parse_batches, ", ".join(f"{name} string" for name in _OUTPUT_COLUMNS)
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for doc_id, document in zip(*batch.columns)
        for row in _parse_document(doc_id.as_py(), document.as_py() or "")
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield _to_record_batch(batch_rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, pa.string()) for column in zip(*rows)], _OUTPUT_COLUMNS
    )


def _parse_document(doc_id: str, document: str | bytes) -> Iterator[tuple]:
    try:
        _create_parser().Parse(document, True)
    except (expat.ExpatError, LookupError, ValueError) as error:
        text = (
            document if isinstance(document, str) else document.decode(errors="replace")
        )
        yield *[None] * len(
            STATEMENT_COLUMNS
        ), doc_id, text, f"not_well_formed: {error}"
    else:
        yield from _parse_statements(document)


def _create_parser() -> "expat.XMLParserType":
    parser = expat.ParserCreate(namespace_separator=_SEPARATOR)
    parser.namespace_prefixes = True
    parser.buffer_text = True
    return parser


def _parse_statements(document: str | bytes) -> Iterator[tuple]:
    statements, text_buffer = [], []
    depth, subject, property_attrs = 0, None, None

    def start_element(name: str, attributes: dict[str, str]) -> None:
        nonlocal depth, subject, property_attrs
        depth += 1
        property_attrs = None
        text_buffer.clear()
        if depth == 2:
            subject = _get_prefixed_attributes(attributes).get("rdf:about")
        elif depth == 3 and subject is not None:
            property_attrs = _get_prefixed_attributes(attributes)

    def end_element(name: str) -> None:
        nonlocal depth, property_attrs
        depth -= 1
        if property_attrs is None:
            return
        predicate = "".join(name.split(_SEPARATOR)[:2])
        resource = property_attrs.get("rdf:resource")
        obj, obj_kind = (
            ("".join(text_buffer), "literal") if resource is None else (resource, "iri")
        )
        lang, datatype = property_attrs.get("xml:lang"), property_attrs.get(
            "rdf:datatype"
        )
        statements.append(
            (subject, predicate, obj, obj_kind, lang, datatype, None, None, None)
        )
        property_attrs = None

    parser = _create_parser()
    parser.StartElementHandler = start_element
    parser.EndElementHandler = end_element
    parser.CharacterDataHandler = text_buffer.append
    for offset in range(0, len(document), _CHUNK_SIZE):
        parser.Parse(
            document[offset : offset + _CHUNK_SIZE],
            offset + _CHUNK_SIZE >= len(document),
        )
        yield from statements
        statements.clear()


def _get_prefixed_attributes(attributes: dict[str, str]) -> dict[str, str]:
    """Return an element's namespace-prefixed attributes, keyed by ``prefix:name``."""
    prefixed_attrs = {}
    for name, value in attributes.items():
        parts = name.split(_SEPARATOR)
        if len(parts) == 3:
            prefixed_attrs[f"{parts[2]}:{parts[1]}"] = value
    return prefixed_attrs

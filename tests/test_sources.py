"""Tests for readers and writers using files on disk. All malformed input is synthetic."""

import codecs
import gzip
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.types import StructType

from pharmaloom.catalogue import definitions_sql as sql
from pharmaloom.plans import graph_files, price_files
from pharmaloom.sources import rdfxml
from pharmaloom.sources.delimited import DelimitedFormat, read_delimited
from pharmaloom.sources.jsonlines import parse_json_objects, profile_json_fields
from pharmaloom.sources.libsvm import read_libsvm
from pharmaloom.sources.lines import read_lines, transcode
from pharmaloom.sources.ntriples import STATEMENT_COLUMNS, read_ntriples, write_ntriples
from pharmaloom.sources.rejects import accepted, quarantine, read_rejects
from pharmaloom.storage.files import read_report
from tests import catalogues
from tests.catalogues import NS, XML_DOCUMENTS
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_lines_uses_relative_path_as_file_name(spark, tmp_path):
    root = tmp_path / "in box"
    (root / "run=1" / "a+b 5%").mkdir(parents=True)
    (root / "run=1" / "a+b 5%" / "x.txt").write_bytes(b"one\r\n\r\ntwo")
    (root / "y.txt.gz").write_bytes(gzip.compress(b"three\n"))
    (root / "_SUCCESS").write_text("hidden")
    nested = [("run=1/a+b 5%/x.txt", line) for line in ("one", "", "two")]
    lines = read_lines(spark, str(root)).select("file_name", "line_text")
    assert_rows_equal(lines, [*nested, ("y.txt.gz", "three")])
    assert read_lines(spark, str(root / "y.txt.gz")).first().file_name == "y.txt.gz"


def test_transcode_preserves_line_order_across_splits(
    spark, tmp_path, tiny_splits, at_scale
):
    lines = [
        f"{number * 7919 % 1000} é€œ’" if number % 50 else "" for number in range(600)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big 1.txt").write_bytes("\n".join(lines).encode("cp1252"))
    (tmp_path / "in" / "small.txt").write_bytes(b"\x81\n")
    result = transcode(read_lines(spark, f"{tmp_path}/in"), "cp1252", f"{tmp_path}/out")
    numbered = [("big 1.txt", number, line) for number, line in enumerate(lines, 1)]
    assert_rows_equal(result, [*numbered, ("small.txt", 1, "\x81")])

    parts = sorted(tmp_path.glob("out/file=big*/from=*/part-*"))
    assert len(parts) > 1
    assert "".join(part.read_text("utf-8") for part in parts).splitlines() == lines
    read_back = (
        read_lines(spark, f"{tmp_path}/out").filter("file_name = 'big 1.txt'").collect()
    )
    assert [row.line_text for row in sorted(read_back)] == lines


def test_transcode_does_not_shuffle_lines(spark, tmp_path, tiny_splits):
    (tmp_path / "in.txt").write_text("line\n" * 1000)
    result = transcode(
        read_lines(spark, f"{tmp_path}/in.txt"), "cp1252", f"{tmp_path}/out"
    )
    assert "artitioning" not in get_physical_plan(
        result
    ) and "FileScan text" in get_physical_plan(result)
    assert_rows_equal(result.select("line_no"), zip(range(1, 1001)))


def test_read_lines_preserves_byte_order_mark(spark, tmp_path, tiny_splits):
    bom = codecs.BOM_UTF8
    files = {
        "plain.txt": [b"a", bom + b"b"],
        "marked [1] 5%.txt": [bom + b"a", b"a", bom + b"a"],
        "long.txt": [bom + bom + b"a", *[b"line"] * 500],
        "first line empty.txt": [bom, b"a"],
        "nothing else.txt": [bom],
        "packed.txt.gz": [bom + b"a", b"b"],
    }
    for name, lines in files.items():
        data = b"\n".join(lines)
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    rows = sorted(read_lines(spark, str(tmp_path)).collect())
    for name, lines in files.items():
        assert [row.line_bytes for row in rows if row.file_name == name] == lines


def parse_quoted_fields(line: str) -> list[str]:
    """Parse a tab-separated line with optionally quoted fields, one character at a time."""
    fields, pos = [], 0
    while pos <= len(line):
        start, content = pos, None
        if line[pos : pos + 1] == '"':
            pos, content = pos + 1, ""
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] in ('\\"', "\\\\")
                content, pos = content + line[pos], pos + 1
            pos = min(pos + 1, len(line))
        end = (line + "\t").index("\t", pos)
        fields.append(
            content if content is not None and end == pos else line[start:end]
        )
        pos = end + 1
    return fields


def test_quoted_fields_match_reference_parser(spark, tmp_path):
    assert parse_quoted_fields('"a\tb"\t"c\\"\\n"d\t"e\\\\\t') == [
        "a\tb",
        '"c\\"\\n"d',
        "e\\\t",
    ]
    rng = random.Random(9)
    lines = [
        "".join(rng.choices('""\t\t\\aé', k=rng.randrange(14))) for _ in range(4000)
    ]
    lines.append('"' + 'long \\" ' * 50_000 + '"\t\t')
    (tmp_path / "in.txt").write_text("\n".join(lines), "utf-8")
    layout = DelimitedFormat(
        StructType.fromDDL("a string, b string, c string"), quote='"'
    )
    df = quarantine(
        read_delimited(spark, f"{tmp_path}/in.txt", layout), f"{tmp_path}/log"
    )
    parsed = [
        (line, [field or None for field in parse_quoted_fields(line)]) for line in lines
    ]
    assert_rows_equal(
        df.select("a", "b", "c"), [fields for _, fields in parsed if len(fields) == 3]
    )
    rejects = read_rejects(spark, f"{tmp_path}/log").select("record")
    assert_rows_equal(rejects, [(line,) for line, fields in parsed if len(fields) != 3])


def test_quoted_price_lines_are_accepted_or_quarantined(spark, catalogue, tmp_path):
    result = price_files.scan_quoted_fields(spark, catalogue.folder, f"{tmp_path}/out")
    lines = catalogue.rows(
        f"SELECT line_id, file_name, line_text FROM {sql.DECODED_LINES}"
    )
    # Rejoin the fields with a delimiter outside Windows-1252 so that they need no quoting.
    unquoted = [
        (line_id, name, "␉".join(parse_quoted_fields(line)))
        for line_id, name, line in lines
    ]
    reference = catalogues.write(tmp_path / "plain", reject_lines=unquoted)
    source_sql = (
        "(SELECT *, log_path AS file_name, NULL AS received_at FROM reject_lines)"
    )
    parsed_sql = sql.PARSED_LINES.replace(sql.DECODED_LINES, source_sql).replace(
        "chr(9)", "'␉'"
    )
    expected = reference.rows(
        f"SELECT file_name, {sql.FIELDS} FROM {parsed_sql} WHERE reason IS NULL"
    )
    assert_rows_equal(result, expected)
    assert len(expected) + read_rejects(
        spark, f"{tmp_path}/out/rejects"
    ).count() == len(lines)


def test_delimited_validation_is_unaffected_by_column_pruning(
    spark, tmp_path, tiny_splits
):
    schema = StructType.fromDDL("id int, note string, day date, weight double")
    layout = DelimitedFormat(schema, separator="|", date_format="yyyy-MM-dd")
    valid = ['1|"open|2020-01-31|1.5'] * 100 + ["|||"]
    invalid = {
        "ID|note|day|weight": "id",
        "3000000000|||": "id",
        "1||2020-02-30|x": "day",
    }
    invalid |= {
        "1|||x": "weight",
        "1||": "field_count",
        "1||||": "field_count",
        "": "field_count",
    }
    (tmp_path / "in.txt").write_text(
        "\n".join(["ID|note|day|weight", *valid, *invalid]) + "\n"
    )

    parsed = read_delimited(spark, f"{tmp_path}/in.txt", layout, header=True)
    df = quarantine(parsed, f"{tmp_path}/log")
    assert (
        df.count()
        == len(df.select("note").collect())
        == len(df.collect())
        == len(valid)
    )
    assert {row.note for row in df.collect()} == {'"open', None}
    assert_rows_equal(
        read_rejects(spark, f"{tmp_path}/log"),
        [("in.txt", *item) for item in invalid.items()],
    )


def _parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_lines_match_stdlib_parser(spark):
    rng = random.Random(3)
    seeds = [
        '{"a":1,"b":"x"}',
        r' {"a": "}\"\\", "c": [1, {"a": null}], "a": -2.5e3}',
        '{"b":{"c":{}},"a":true,"d":[],"b":null}',
        r'{"\u0061":"\u00e9","e":NaN}',
        r'{"\u0061":"\u00e9","e":10}',
    ]
    lines = list(seeds)
    mutations = [*"{}[]\",:\\ \t0199e.+-/'u", ""]
    for _ in range(6000):
        chars = list(rng.choice(seeds))
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(mutations)
        lines.append("".join(chars))
    objects = [
        (line, obj) for line in lines if (obj := _parse_json_object(line)) is not None
    ]
    df = spark.createDataFrame(zip(lines), "line_text string")

    parsed = parse_json_objects(df, ["a"]).collect()
    assert Counter(row.line_text for row in parsed) == Counter(
        line for line, _ in objects
    )
    for row in parsed:
        expected = json.loads(row.line_text).get("a")
        is_string_or_null = expected is None or isinstance(expected, str)
        assert (row.a if is_string_or_null else json.loads(row.a)) == expected

    type_names = {
        str: "string",
        int: "integer",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    type_names |= {dict: "object", type(None): "null"}
    type_counts = Counter(
        (k, type_names[type(v)]) for _, obj in objects for k, v in obj.items()
    )
    missing_counts = {
        name: sum(name not in obj for _, obj in objects) for name, _ in type_counts
    }
    assert_rows_equal(
        profile_json_fields(df),
        [(*key, n, missing_counts[key[0]]) for key, n in type_counts.items()],
    )


def test_ntriples_round_trip_preserves_statements(spark, tmp_path):
    rng = random.Random(4)

    def make_term() -> str:
        tokens = [
            *'a é💊"\\<>{}|^`#.@_:\t\n\r\x00\x85\u2028\ufeff',
            r"\u0041",
            r"\n",
            "^^",
            "$1",
        ]
        return "".join(rng.choices(tokens, k=rng.randrange(8)))

    statements = [("_:a.b", "x:p", "_:c", "blank", None, None)]
    for _ in range(500):
        lang, datatype = rng.choice(
            [(None, None), ("fr-CA", None), (None, "x:" + make_term())]
        )
        statements.append(
            (make_term(), make_term(), make_term(), "literal", lang, datatype)
        )
        statements.append((make_term(), make_term(), make_term(), "iri", None, None))
    df = spark.createDataFrame(
        statements, ", ".join(f"{c} string" for c in STATEMENT_COLUMNS)
    )
    write_ntriples(df, f"{tmp_path}/nt")
    read_back = read_ntriples(spark, f"{tmp_path}/nt", relative_iris=True)
    assert_rows_equal(accepted(read_back).drop("file_name"), statements)


def test_relative_iris_are_quarantined(spark, tmp_path):
    relative = [
        "<s> <p> <o> .",
        "<> <> <> .",
        "<x:s> <x:p> </a:b> .",
        '<x:s> <x:p> "1"^^<int> .',
    ]
    (tmp_path / "in.nt").write_text(
        "\n".join([*relative, r"<a+b.c-1:> <\u0078:p> _:o ."])
    )
    statements = quarantine(
        read_ntriples(spark, f"{tmp_path}/in.nt"), f"{tmp_path}/log"
    )
    assert_rows_equal(statements.select("subj", "pred"), [("a+b.c-1:", "x:p")])
    assert_rows_equal(
        read_rejects(spark, f"{tmp_path}/log").select("record"), zip(relative)
    )


def test_invalid_unicode_escapes_are_quarantined(spark, tmp_path):
    escapes = [
        r"\uD83D\uDC8A",
        r"\U0010FFFF",
        r"\uD83D",
        r"\uDC8A",
        r"\U00110000",
        r"\U0000D800",
    ]
    lines = [f'<x:s> <x:p> "{escape}" .' for escape in escapes]
    (tmp_path / "in.nt").write_text("\n".join(["# comment", "", *lines]))
    statements = quarantine(
        read_ntriples(spark, f"{tmp_path}/in.nt"), f"{tmp_path}/log"
    )
    assert_rows_equal(statements.select("obj"), zip(["💊", "\U0010ffff"]))
    assert_rows_equal(
        read_rejects(spark, f"{tmp_path}/log").select("record"), zip(lines[2:])
    )


def test_rdfxml_edge_cases(spark, awkward, tmp_path):
    label = ' a & é<"b\\">\r\n'
    expected = [
        ("x:a/1000001", NS + "label", label, "literal", "fr", None),
        ("x:a/1000001", NS + "titulaire", "Bêta", "literal", None, None),
        ("x:a/1000001", NS + "empty", "", "literal", None, None),
        ("x:a/1000001", "x:other#label", "rebound", "literal", None, None),
        ("x:a/1000001", NS + "ephMRA", "x:c/a b{1}", "iri", None, None),
        ("x:a/1000001", "bare", "💊", "literal", None, None),
        ("", NS + "type", "", "iri", None, None),
        *[("y:1000001", NS + "notation", "7654321", "literal", None, "x:code")] * 2,
    ]
    assert_rows_equal(graph_files.rdfxml_to_triples(spark, awkward.folder), expected)

    products = graph_files.rdfxml_product_table(spark, awkward.folder, str(tmp_path))
    assert_rows_equal(products, [(1000001, label, "Bêta", "x:c/a b{1}", 7654321)] * 2)
    assert read_report(spark, f"{tmp_path}/product_table") == {"n_rows": 2}
    written = read_ntriples(spark, f"{tmp_path}/ntriples", relative_iris=True)
    assert_rows_equal(written.select(*STATEMENT_COLUMNS), expected)
    assert read_report(spark, f"{tmp_path}/losses") == {"n_rows": 0}
    malformed = [text for text in XML_DOCUMENTS[3:] if text != "<r/>"]
    assert_rows_equal(
        read_rejects(spark, f"{tmp_path}/rejects").select("record"), zip(malformed)
    )


def test_annotations_unsupported_by_ntriples_are_logged(spark, tmp_path):
    document = """<r xmlns:rdf="x:"><d rdf:about="s">
        <a xml:lang="fr" rdf:datatype="x:t">1</a><b xml:lang="fr" rdf:resource="x:o"/>
        <c xml:lang="fr_FR" rdf:datatype="x:t">3</c><d xml:lang="">4</d><e xml:lang="fr">5</e>
    </d></r>"""
    source = catalogues.write(tmp_path / "in", rdfxml_docs=[(1, document)])
    losses = [
        ("s", "a", "1", "literal", "fr", "x:t", "datatype_beside_language_tag"),
        ("s", "b", "x:o", "iri", "fr", None, "annotation_on_resource"),
        ("s", "c", "3", "literal", "fr_FR", "x:t", "malformed_language_tag"),
        ("s", "d", "4", "literal", "", None, "malformed_language_tag"),
    ]
    result = graph_files.rdfxml_to_triples(spark, source.folder, f"{tmp_path}/out")
    assert_rows_equal(
        result, [*(row[:-1] for row in losses), ("s", "e", "5", "literal", "fr", None)]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/losses"), losses)
    assert read_report(spark, f"{tmp_path}/out/losses") == {"n_rows": 4}
    written = read_ntriples(spark, f"{tmp_path}/out/ntriples", relative_iris=True)
    assert_rows_equal(
        written.select("lang", "datatype"),
        [("fr", None), (None, None), (None, "x:t"), (None, None), ("fr", None)],
    )


def test_large_document_yields_statements_in_batches():
    resources = '<d rdf:about="s"><p>é and more text</p></d>' * 50_000
    documents = [f'<r xmlns:rdf="x:">{resources}{end}' for end in ("</r>", "<cut off")]
    input_batch = pa.record_batch(
        {"doc_id": ["whole", "broken"], "xml_text": documents}
    )
    parsed = list(rdfxml._parse_batches(iter([input_batch])))
    assert [batch.num_rows for batch in parsed] == [20_000, 20_000, 10_001]
    assert {text for batch in parsed for text in batch["obj"].to_pylist()} == {
        "é and more text",
        None,
    }


def test_rdfxml_files_are_read_in_their_declared_encoding(spark, tmp_path):
    document = '<r xmlns:rdf="x:"><d rdf:about="s"><p>é</p></d></r>'
    declaration = '<?xml version="1.0" encoding="{}"?>'
    (tmp_path / "a.rdf").write_text(
        declaration.format("ISO-8859-1") + document, "latin-1"
    )
    (tmp_path / "b.rdf").write_text(document, "utf-16")
    (tmp_path / "c.rdf").write_text(
        declaration.format("unheard-of") + document, "utf-8"
    )
    statements = graph_files.rdfxml_to_triples(spark, {"rdfxml_docs": str(tmp_path)})
    assert_rows_equal(statements, [("s", "p", "é", "literal", None, None)] * 2)


@pytest.mark.parametrize("n_features", [3, 500])
def test_read_libsvm_parses_labels_and_feature_vectors(spark, tmp_path, n_features):
    (tmp_path / "in.svm").write_text(
        f"-0 1:2 2:0 3:-1e-3\n# note\n7\n1 {n_features + 1}:1\n"
    )
    points = quarantine(
        read_libsvm(spark, f"{tmp_path}/in.svm", n_features), f"{tmp_path}/log"
    )
    assert [(str(point.label), point.features) for point in points.collect()] == [
        ("0.0", Vectors.sparse(n_features, {0: 2, 2: -0.001})),
        ("7.0", Vectors.sparse(n_features, {})),
    ]
    assert read_rejects(spark, f"{tmp_path}/log").count() == 1

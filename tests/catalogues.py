"""Small test catalogues. All rows are synthetic, including the corrupted text."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pharmaloom.catalogue.prices import ACTIVE, CODES, FIELDS, MARKETED
from tests.support import Catalogue

NS = "http://vocab.example/ns#"
MAX_INT64 = 2**63 - 1

_TYPES = {
    **dict.fromkeys(
        [*CODES, "line_id", "doc_id", "substance_code", "class_id"], pa.int64()
    ),
    "received_at": pa.timestamp("us", "UTC"),
    "line_bytes": pa.binary(),
}
_COLUMNS = {
    "triples": "subj pred obj lang datatype",
    "nt_lines": "line_id line_text",
    "rdfxml_docs": "doc_id xml_text",
    "price_lines": "line_id file_name received_at line_bytes",
    "presentations": " ".join([*FIELDS, "received_at"]),
    "reject_lines": "line_id log_path line_text",
    "compositions": "cis form substance_code substance_name dosage dose_ref nature",
    "products": "cis product",
    "class_lines": "line_id line_text",
    "labelled_packs": "cip7 class_id cis substance_code form institutional refund_rate final_price",
    "svm_lines": "line_id line_text",
}


def to_arrow_table(source: str, rows: list[tuple]) -> pa.Table:
    types = _TYPES | (
        {"final_price": pa.decimal128(18, 2)} if source == "labelled_packs" else {}
    )
    schema = pa.schema(
        (name, types.get(name, pa.string())) for name in _COLUMNS[source].split()
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(folder: Path, **rows_by_source: list[tuple]) -> Catalogue:
    """Write a catalogue of the given rows. Omitted sources are empty and omitted fields are null."""
    folder.mkdir(exist_ok=True)
    for source in _COLUMNS:
        pq.write_table(
            to_arrow_table(source, rows_by_source.get(source, [])),
            folder / f"{source}.parquet",
        )
    return Catalogue(folder)


def assign_line_ids(lines: list) -> list[tuple]:
    """Assign sparse, increasing line ids starting below zero, then shuffle the rows."""
    rows = [
        (index * 10**12 - 5, *(line if isinstance(line, tuple) else (line,)))
        for index, line in enumerate(lines)
    ]
    random.Random(0).shuffle(rows)
    return rows


def make_arrival_time(day: int) -> datetime:
    return datetime(2023, 1, day, tzinfo=UTC)


def make_declaration(**overrides: object) -> dict:
    values = [1, 10, "boîte", ACTIVE, MARKETED, "05/03/2020", 1000010, "oui", "65%"]
    return dict(zip(FIELDS, [*values, "10,00", "11,02", "1,02", "note"])) | overrides


def make_price_line(**overrides: object) -> bytes:
    fields = (
        "" if value is None else str(value)
        for value in make_declaration(**overrides).values()
    )
    return "\t".join(fields).encode("cp1252")


_AMOUNTS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "0,004",
        "0,005",
        "-0,004",
        "-0,005",
        "-1,00",
        "+2",
        " 3,5 ",
    ),
    *(
        "1,234,56",
        "2,50 €",
        "1e2",
        ",5",
        "5,",
        "1\xa0",
        "NaN",
        "0," + "4" * 50,
        "9" * 15 + ",995",
    ),
    *("7.25", "-1 234,50€", "12,34,56", "1" * 16, "0" * 15, "123456789012345,67"),
]
_EDGE_CASE_FIELDS = {
    "cis": [None, -4, MAX_INT64],
    "cip7": [None, 0, MAX_INT64],
    "pack_label": [None, " ", '"ouvert', "d’œuf – 5 €", "a\\b"],
    "admin_status": [None, ACTIVE.lower(), ACTIVE + " ", "Présentation abrogée"],
    "market_status": [None, " " + MARKETED, "Arrêt"],
    "declared_on": [
        *(None, "", "29/02/2020", "29/02/1900", "31/04/2021", "4/3/2022", "01/01/0001"),
        *(
            "01/01/0000",
            "10/10/1582",
            "31/12/9999",
            "01/01/+12020",
            " 05/03/2020",
            "2020-03-05",
        ),
    ],
    "cip13": [None, 12345, 1234567890123],
    "institutional": [None, "non"],
    "refund_rate": [
        None,
        "",
        "%",
        "30 %",
        " 100%",
        "65\xa0%",
        "65%/100%",
        "007%",
        "1000%",
        "n.c.",
    ],
    "base_price": _AMOUNTS,
    "final_price": _AMOUNTS,
    "tax": _AMOUNTS,
    "info": [None, " ", "é" * 40_000],
}


def _generate_declarations(rng: random.Random, n_rows: int) -> list[dict]:
    """Generate one row per edge-case value, then random combinations skewed towards product 1."""
    rows = [
        {name: value} for name, values in _EDGE_CASE_FIELDS.items() for value in values
    ]
    for _ in range(n_rows):
        pack = rng.randrange(10, 60)
        row = {"cis": max(1, pack // 2 - 12), "cip7": pack, "cip13": 1000000 + pack}
        row["base_price"] = f"{rng.randrange(1, 9)},00"
        edge_case_fields = rng.sample(
            list(_EDGE_CASE_FIELDS), rng.choice([0, 0, 1, 2, 4])
        )
        rows += [
            row
            | {name: rng.choice(_EDGE_CASE_FIELDS[name]) for name in edge_case_fields}
        ] * rng.choice([1, 1, 1, 5])
    return rows


def _generate_price_lines(rng: random.Random) -> list[tuple]:
    header = "\t".join(FIELDS).encode()
    files = ["a.txt", "2023/prix d’été+1%.txt", "_b*:=.txt", "marked.txt", ""]
    first_lines = [
        header.upper(),
        make_price_line(),
        b"",
        b"\xef\xbb\xbf" + make_price_line(),
        b"Cis",
    ]
    edge_cases = [
        header,
        header,
        b"",
        b"\t" * 12,
        b"cisx\t1",
        make_price_line() + b"\t",
        make_price_line()[:30],
    ]
    edge_cases += [
        make_price_line() + bytes(range(0x7F, 0x100)),
        make_price_line().decode("cp1252").encode(),
    ]
    edge_cases += [b"1\x85" + make_price_line()[1:], b"\xef\xbb\xbf" + header]
    for code in CODES:
        texts = ["381354B", " 1", "1.0", "+12", "-0012", "9" * 19, "0" * 30 + "7"]
        edge_cases += [make_price_line(**{code: text}) for text in texts]
    remaining_lines = edge_cases + [
        make_price_line(**row) for row in _generate_declarations(rng, 200)
    ]
    file_lines = [
        *enumerate(first_lines),
        *((rng.choice([0, 0, 1, 2, 3]), line) for line in remaining_lines),
    ]
    return assign_line_ids(
        [
            (files[file_index], make_arrival_time(1 + file_index % 3), line)
            for file_index, line in file_lines
        ]
    )


def _generate_triples(rng: random.Random) -> list[tuple]:
    packs = [f"x/pack/{1000000 + number}" for number in range(10, 40)]
    subjects = [
        *packs,
        "y/1000010",
        "_:b1",
        "x/123456",
        "x/0012345",
        "x/123456789012345",
    ]
    objects = {
        "label": ["", " a", "Z", "é", "e\u0301", "\uffee", "💊", "two\nlines"],
        "titulaire": ["Acme", "acme", "Acme ", "Bêta & fils"],
        "ephMRA": [f"c{number}" for number in range(8)] + ["alone"],
        "notation": [
            "none",
            "u/7654321",
            "7654321",
            "20221115/2900000000001",
            "1234567890123456",
        ],
        "type": ["Pack"],
    }
    rows = [
        (subject, NS + name, rng.choice(values), rng.choice(["fr", "FR", "en", None]))
        for subject in subjects
        for name, values in objects.items()
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    rows += [(packs[0], NS + name, values[0]) for name, values in objects.items()] * 2
    rows += [
        (packs[0], NS + "notation", str(5000000 + number % 50)) for number in range(90)
    ]
    bundle_edges = [
        *zip(packs[:19], packs[1:20]),
        (packs[19], packs[15]),
        (packs[2], packs[6]),
    ]
    bundle_edges += [
        (packs[25], packs[25]),
        (packs[24], packs[25]),
        ("_:b1", "leaf"),
        *bundle_edges[:3],
    ]
    bundle_edges += [(packs[0], pack) for pack in packs[20:24]] + [(packs[1], "no id")]
    rows += [(bundle, NS + "composedBy", member) for bundle, member in bundle_edges]
    subclass_edges = [
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 3),
        (6, 6),
        (0, 1),
        (20, 21),
    ]
    rows += [
        (f"c{child}", NS + "subClassOf", f"c{parent}")
        for child, parent in subclass_edges
    ]
    rows += [("z/7777777", "Lone", ""), ("nobody", "without ids", "x")]
    return [*rows, (packs[1], "http://old.example/ns#label", "old")]


def _generate_compositions(rng: random.Random) -> list[tuple]:
    form_dose_pairs = [("comprimé", "un comprimé")] * 12 + [
        *(("solution injectable", "1 ml"), ("solution", "une poche pour perfusion")),
        *(
            ("vaccin", "une seringue"),
            ("solution", "un stylo"),
            ("vaccin buvable", "un STYLO"),
        ),
        *(
            ("Injectable", "1 ml"),
            ("İNJECTABLE", ""),
            ("pansement perforé", None),
            (None, None),
        ),
    ]
    rows = []
    for cis in [1] * 6 + [*range(2, 15)] * 2 + [None, None, 99, MAX_INT64]:
        form, dose_ref = rng.choice(form_dose_pairs)
        code = rng.choice([2202, 2202, 2202, 2092, 1014, 24245, 9, None])
        name, nature = rng.choice(["A", "A", "a", None]), rng.choice(
            ["SA"] * 6 + ["FT"]
        )
        rows += [(cis, form, code, name, "1 g", dose_ref, nature)] * rng.choice(
            [1, 1, 2]
        )
    rows += [
        (50, form, 10, None, None, dose_ref, "SA") for form, dose_ref in form_dose_pairs
    ]
    rows += [
        (3, "gel", 94037, "N", "1 g", "", nature)
        for nature in (None, "sa", "SA ", "SA")
    ]
    codes = [-1, 9, 10, 100, 2202, 2092, MAX_INT64]
    return rows + [
        (cis, "gel", code, "B", "", "g", "SA") for cis in (60, 61) for code in codes
    ]


def _generate_labelled_packs(rng: random.Random) -> list[tuple]:
    counts = {
        **{
            (2202, 117): 90,
            (2202, 394): 7,
            (2092, 117): 12,
            (2092, 204): 12,
            (94037, 372): 25,
        },
        **{
            (1014, 394): 9,
            (1014, 372): 9,
            (2202, 5): 2,
            (24563, 56): 6,
            (30981, 422): 4,
        },
        **{(117, 2202): 3, (7, 5): 8, (8, 117): 8, (8, 394): 1, (9, 9): 3, (10, 10): 3},
        **{
            (11, 372): 8,
            (11, 6): 2,
            (0, 6): 8,
            (-3, -1): 2,
            (MAX_INT64, 10): 1,
            (None, 117): 4,
        },
        **{(None, 77): 1, (159, 1810): 1},
        **{(500 + i, 900 + i + offset): 1 for i in range(25) for offset in (0, 1)},
    }
    rows = []
    for (code, class_id), n_rows in counts.items():
        for _ in range(n_rows):
            pack = rng.randrange(250)
            forms = (
                ["gel"] if class_id in (204, 394) else ["comprimé", "", "null", "l'a"]
            )
            price = rng.choice([None, Decimal(rng.randrange(2000)) / 100])
            attributes = (rng.choice(forms), rng.choice(["oui", None]), "65", price)
            rows.append((pack, class_id, pack // 3, code, *attributes))
    return rows + [rows[0]] * 120 + [(999, 117, 1, None, "gel")]


NT_LINES = [
    r'<x:a/1000001> <{NS}label> "two words"@fr .',
    r'<x:a/1000001><{NS}label>"tab\there \"q\" \\n \'\b\f\r\n"@en-GB.# note "x" .',
    '\t<y:b/1000001>\t<{NS}titulaire>\t"a . # b" . \t',
    r"<x:a/1000001> <{NS}eph\u004DRA> <x:c/\U000000E9> .",
    r'<x:a/1000001> <{NS}notation> "0000007"^^<x:\u0074ype> .',
    r'<x:a/1000001> <{NS}notation> "" .',
    r'<x:a/1000001> <{NS}notation> "" .',
    r'_:b.1 <x:p> "\U0001F48A\u00e9\\u00e9 \uFEFF\U0000FEFF💊" .',
    '_:é <x:p> "raw\ttab \u0085\u2028" . # \u2028',
    "_:b1<x:p>_:b-2.",
    '<x:long> <x:p> "' + r"\u00e9 a" * 8000 + '" .',
    *("", " \t", "# comment", " #<x:a> <x:p> <x:o> ."),
    *("<x:a> <x:p> <x:o>", "<x:a>", '<x:a> <x:p> "open .', r'<x:a> <x:p> "\x41" .'),
    *(
        "<x: a> <x:p> <x:o> .",
        '"s" <x:p> <x:o> .',
        "<x:a> _:p <x:o> .",
        "<x:a> <x:p> <x:o> . x",
    ),
    *('<x:a> <x:p> "a"@ .', '<x:a> <x:p> "a"@fr^^<x:t> .', r"<x:\n> <x:p> <x:o> ."),
    *(r'<x:a> <x:p> "\u12" .', "<x:a> <x:p> 12 .", "<x:a> <x:p> _:b. ."),
    "\ufeff<x:a> <x:p> <x:o> .",
]

XML_DOCUMENTS = [
    f"""<?xml version="1.0" encoding="ISO-8859-1"?>
    <!DOCTYPE r [<!ENTITY firm "Bêta">]>
    <rdf:RDF xmlns:rdf="x:rdf#" xmlns:v="{NS}" xmlns:r="x:rdf#" xml:lang="de">
      <rdf:Description rdf:about="x:a/1000001">
        <v:label xml:lang="fr"> a &amp; &#233;<!-- no --><![CDATA[<"b\\">]]>&#13;\n</v:label>
        <v:titulaire>&firm;</v:titulaire>
        <v:empty/>
        <v:nested>text<v:label>inner</v:label>tail</v:nested>
        <v:label xmlns:v="x:other#">rebound</v:label>
        <ephMRA xmlns="{NS}" rdf:resource="x:c/a b{{1}}">ignored</ephMRA>
        <bare r:resource="x:not-as-written">💊</bare>
      </rdf:Description>
      <rdf:Description r:about="x:skipped"><v:label>no subject</v:label></rdf:Description>
      <v:Pack rdf:about=""><v:type rdf:resource=""/></v:Pack>
    </rdf:RDF>""",
    *[f"""<root xmlns:rdf="x:rdf#" xmlns:cat="{NS}"><any rdf:about="y:1000001">
        <cat:notation rdf:datatype="x:code">7654321</cat:notation></any></root>"""] * 2,
    '<r xmlns:rdf="x:rdf#"><d rdf:about="x:1"><v:label>undeclared</v:label></d></r>',
    '<r xmlns:rdf="x:rdf#"><d rdf:about="x:1"><label>cut off</label></d>',
    '<r xmlns:rdf="x:rdf#"><d rdf:about="x:1"><label>&unknown;</label></d></r>',
    *("<r/>", "<r/><r/>", ""),
]

CLASS_LINES = [
    *(
        '{"cip":10,"idclass":117}',
        ' {"idclass" : "+0204", "cip" : "010"}\t',
        "{}",
        '{"":1}',
    ),
    *(
        '{"cip":11,"idclass":1.5}',
        '{"cip":11,"idclass":" 1"}',
        '{"cip":11,"idclass":true}',
    ),
    *('{"cip":12,"idclass":1,"idclass":null}', '{"cip":"x","cip":12,"idclass":-7}'),
    *('{"CIP":13,"idclass":1}', '{"o":{"cip":13,"s":"}"},"idclass":1,"l":[{"a":[]}]}'),
    *(
        r'{"\u0063ip":14,"idclass":"\u0033","libclass":"a\"}{\\"}',
        '{"cip":[15],"idclass":{}}',
    ),
    *(
        f'{{"cip":{MAX_INT64},"idclass":3}}',
        f'{{"cip":{MAX_INT64 + 1},"idclass":3}}',
        '{"n":1e2}',
    ),
    *(
        "",
        "null",
        "7",
        '[{"cip":16,"idclass":1}]',
        '{"cip":16,"idclass":1',
        "{'cip':16}",
    ),
    *(
        '{"cip":16,"idclass":1} x',
        '{"cip":16,"idclass":1}{}',
        '{"cip":016,"idclass":1}',
    ),
]

SVM_LINES = [
    *(
        "1",
        " 2  1:1   64:-2.5e-1 ",
        "-0 2:0 3:-0.0",
        "+1.50 003:1 4:1e-999",
        "0 5:1e308",
        "1E1",
    ),
    *(
        "",
        "  ",
        "# note",
        "1 0:1",
        "1 65:1",
        "1 2:1 2:1",
        "1 3:1 2:1",
        "1 1:abc",
        "1 1:1 # note",
    ),
    *(
        "1\t1:1",
        "1 1:",
        "1 :1",
        "a 1:1",
        "1 1:.5",
        "1 1:1.",
        "1 1:1e999",
        "1e999",
        "NaN",
        "1 +1:1",
    ),
    *("1 99999999999:1", "1 1:1 99999999999999999999:1", "1 1:1d"),
]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every source, with nulls, duplicates, ties, skew and format edge cases."""
    rng = random.Random(1)
    declarations = _generate_declarations(rng, 250) + [
        {"declared_on": "05/03/2020\n"},
        {"tax": "1\n"},
    ]
    class_ids = rng.choices([117, 117, 204, 394], k=60)
    labels = [
        json.dumps({"cip": rng.randrange(10, 55), "idclass": class_id})
        for class_id in class_ids
    ]
    reasons = rng.choices(["Date: bad", "Date", " Date: x:y", ":", "", None], k=130)
    records = ["a\tb", " é", None, "x\t10", "1\t9X\t\t\t\t\t3400900000115", "1\t999"]
    entries = [
        json.dumps({"record": rng.choice(records), "reason": reason})
        for reason in reasons
    ]
    logs = [
        ("run 1/bad/log-0.json", line)
        for line in ["", '{"reason":"cut', "[]", *entries]
    ]
    logs += [
        ("run2/é.json", "{}"),
        ("run2/é.json", '{"reason":"a","reason":"b"}'),
        ("void", ""),
    ]
    points = [
        f"{label} {label}:1 49:{rng.choice([-1, 1, 2, 3])} 50:{rng.choice([-1, 0, 7])} "
        f"52:{rng.random():.3f}"
        for label in rng.choices([1, 2, 3], k=80)
    ]
    return {
        "triples": _generate_triples(rng),
        "nt_lines": assign_line_ids([line.replace("{NS}", NS) for line in NT_LINES]),
        "rdfxml_docs": assign_line_ids(XML_DOCUMENTS),
        "price_lines": _generate_price_lines(rng),
        "presentations": [
            (*make_declaration(**row).values(), make_arrival_time(rng.choice([1, 2])))
            for row in declarations
        ],
        "reject_lines": assign_line_ids(logs),
        "compositions": _generate_compositions(rng),
        "products": [
            (cis, f"P{cis % 9}") for cis in (*range(1, 13), 1, 1, 50, 70, 70, MAX_INT64)
        ]
        + [(1, "other"), (2, None), (None, "nameless"), (None, None)],
        "class_lines": assign_line_ids(CLASS_LINES + labels),
        "labelled_packs": _generate_labelled_packs(rng),
        "svm_lines": assign_line_ids(SVM_LINES + points + points[:1] * 40),
    }

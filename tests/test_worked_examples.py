"""Test jobs on small inputs with hand-computed expected results. The corrupt rows are synthetic."""

import json
from datetime import date
from decimal import Decimal

from pharmaloom.catalogue.prices import ACTIVE
from pharmaloom.plans import graph_tables, integration, market, price_audits, recovery
from tests import catalogues
from tests.catalogues import NS, make_arrival_time, make_declaration, make_price_line
from tests.support import assert_rows_equal


def declared(arrival_day: int = 1, **overrides: object) -> tuple:
    return *make_declaration(**overrides).values(), make_arrival_time(arrival_day)


def make_delivered_rows(*lines: bytes) -> list[tuple]:
    return [
        (index, "week.txt", make_arrival_time(9), line)
        for index, line in enumerate(lines)
    ]


def test_encoding_audit_counts_utf8_lines_and_dropped_packs(spark, tmp_path):
    active_line = make_price_line()
    withdrawn_line = make_price_line(admin_status="Présentation abrogée")
    utf8_lines = [
        line.decode("cp1252").encode() for line in (active_line, withdrawn_line)
    ]
    catalogue = catalogues.write(
        tmp_path,
        price_lines=make_delivered_rows(active_line, b"plain ASCII", *utf8_lines),
    )
    assert_rows_equal(
        recovery.encoding_audit(spark, catalogue.folder), [("week.txt", 4, 2, 1)]
    )


def test_field_repairs_proposes_only_unambiguous_fixes(spark, tmp_path):
    rows = [
        declared(cis=1, cip7=1234567, cip13=3400912345670),
        declared(cis=2, cip7=None, cip13=3400976543210),
        declared(cis=3, cip7=None, cip13=9999999999999),
        declared(cis=4, base_price="1,234,56", tax="2,50 €", final_price="12,34,56"),
        declared(cis=5, declared_on="2020-03-05", admin_status=ACTIVE.upper()),
        declared(cis=6, declared_on="31/4/2021"),
    ]
    repairs_df = recovery.field_repairs(
        spark, catalogues.write(tmp_path, presentations=rows).folder
    )
    assert_rows_equal(
        repairs_df.select("cis", "column_name", "proposed"),
        [
            (2, "cip7", "7654321"),
            (4, "base_price", "1234,56"),
            (4, "tax", "2,50"),
            (5, "declared_on", "05/03/2020"),
            (5, "admin_status", ACTIVE),
        ],
    )


def test_reject_follow_up_finds_packs_declared_in_later_files(spark, tmp_path):
    codes_by_case = {
        "stored": {"cip7": 1234567},
        "later": {"cip7": 20},
        "unsound later": {"cip7": 30},
        "by long code": {"cip7": "12345B7", "cip13": 3400912345670},
        "unreadable": {"cip7": "12345B7", "cip13": 9999912345670},
    }
    records = (
        make_price_line(info=name, **codes).decode("cp1252")
        for name, codes in codes_by_case.items()
    )
    catalogue = catalogues.write(
        tmp_path,
        reject_lines=[
            (n, "log", json.dumps({"record": text})) for n, text in enumerate(records)
        ],
        presentations=[declared(cip7=1234567, cip13=3400912345670)],
        price_lines=make_delivered_rows(
            make_price_line(cip7=20), make_price_line(cip7=30, tax="-1")
        ),
    )
    rows = recovery.reject_follow_up(spark, catalogue.folder).collect()
    assert {row.record.split("\t")[-1]: row.status for row in rows} == {
        "stored": "declared",
        "later": "declared",
        "unsound later": "missing",
        "by long code": "declared",
        "unreadable": "unidentified",
    }


def test_bundle_loops_reports_only_bundles_in_a_cycle(spark, tmp_path):
    edges = ["ab", "bc", "ca", "cb", "cd", "de", "ee", "ef", "za"]
    catalogue = catalogues.write(
        tmp_path, triples=[(src, NS + "composedBy", dst) for src, dst in edges]
    )
    cycles_df = graph_tables.bundle_loops(spark, catalogue.folder)
    assert_rows_equal(cycles_df, [("a", 3), ("b", 2), ("c", 2), ("e", 1)])


def test_price_changes_combines_presentations_and_price_lines(spark, tmp_path):
    catalogue = catalogues.write(
        tmp_path,
        presentations=[
            declared(1, declared_on="01/12/2022", base_price="10,00", tax="1,00"),
            declared(2, declared_on="05/12/2022", base_price="99,00", tax="1,00"),
            declared(3, declared_on="05/12/2022", base_price="10,00", tax="1,00"),
        ],
        price_lines=make_delivered_rows(
            make_price_line(declared_on="04/01/2023", base_price="8,50", tax="1,00")
        ),
    )
    assert_rows_equal(
        market.price_changes(spark, catalogue.folder),
        [
            (
                10,
                date(2023, 1, 4),
                Decimal("9.50"),
                Decimal("11.00"),
                30,
                Decimal("-1.50"),
            )
        ],
    )


def test_market_class_agreement_deduplicates_packs(spark, tmp_path):
    class_by_pack = {1: 117, 2: 117, 3: 372, 4: 372}
    catalogue = catalogues.write(
        tmp_path,
        presentations=[
            declared(cip7=pack, cip13=10**7 + pack) for pack in (1, 1, 2, 3, 4)
        ],
        triples=[
            (f"x:{10**7 + pack}", NS + "ephMRA", "A01") for pack in (1, 2, 3, 3, 5)
        ],
        class_lines=[
            (n, json.dumps({"cip": n, "idclass": class_id}))
            for n, class_id in class_by_pack.items()
        ],
    )
    assert_rows_equal(
        market.market_class_agreement(spark, catalogue.folder),
        [("A01", 3, 2, 117, 2, 2 / 3)],
    )


def test_float_amount_audit_detects_rounding_errors(spark, tmp_path):
    rows = [
        declared(cip7=1, base_price="0,10", final_price=" 3e-1\t", tax="0,20"),
        declared(cip7=2, base_price="1,25", final_price="1e999", tax="-0,25"),
        declared(cip7=3, base_price=",5", final_price="NaN", tax="5."),
        declared(cip7=4, base_price="1,234,56", final_price="1d", tax=None),
    ]
    assert_rows_equal(
        price_audits.float_amount_audit(
            spark, catalogues.write(tmp_path, presentations=rows).folder
        ),
        [
            (1, 0.1, 0.3, 0.2, 0.1 + 0.2, Decimal("0.30"), False),
            (2, 1.25, None, -0.25, 1.0, Decimal("1.00"), True),
            (3, 0.5, None, 5.0, 5.5, None, None),
            (4, None, None, None, None, None, None),
        ],
    )


def test_drift_is_the_fraction_of_rows_that_changed_class(spark, tmp_path):
    old_labels = [
        (117, 2202),
        (117, 2202),
        (117, 2202),
        (372, 2202),
        (372, 2092),
        (5, 7),
        (5, 8),
    ]
    new_labels = {1: (117, 2202), 2: (372, 2202), 3: (6, 7), 4: (5, 8), 5: (5, 9)}
    catalogue = catalogues.write(
        tmp_path,
        labelled_packs=[
            (n, class_id, n, code, "gel")
            for n, (class_id, code) in enumerate(old_labels)
        ],
        price_lines=make_delivered_rows(
            *(make_price_line(cis=pack, cip7=pack) for pack in new_labels)
        ),
        compositions=[
            (n, "gel", code, None, None, "1 g", "SA")
            for n, (_, code) in new_labels.items()
        ],
        products=[(n, "name") for n in new_labels],
        class_lines=[
            (n, json.dumps({"cip": n, "idclass": class_id}))
            for n, (class_id, _) in new_labels.items()
        ],
    )
    assert_rows_equal(
        integration.model_drift_check(spark, catalogue.folder),
        [
            (2202, 4, 2, 117, 117, 0.25, 117, 1),
            (2092, 1, 0, 372, None, None, 372, 0),
            (7, 1, 1, 5, 6, 1.0, None, None),
            (8, 1, 1, 5, 5, 0.0, None, None),
            (9, 0, 1, None, 5, None, None, None),
        ],
    )

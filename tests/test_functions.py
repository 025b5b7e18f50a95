from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit

from pharmaloom.functions import amounts, codes, text, vectors


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, dtype: str = "string") -> None:
        result_df = spark.createDataFrame(zip(expected), f"cell {dtype}").select(
            column_fn("cell")
        )
        assert (
            dict(zip(expected, (value for (value,) in result_df.collect()))) == expected
        )

    return assert_outputs


def test_parse_integer(check):
    valid = {"7": 7, "+007": 7, "-0": 0, str(-(2**63)): -(2**63)}
    invalid = [None, "", " 7", "7\n", "7.0", "1e3", "381354B", "٧", str(2**63)]
    check(codes.parse_integer, valid | dict.fromkeys(invalid))


def test_extract_id(check):
    expected = {
        "a/123456": None,
        "a/0012345": 12345,
        "a/123456789012345": 1234567890123,
        "12/20230201/3400900000001": 20230201,
        None: None,
    }
    check(codes.extract_id, expected)


def test_parse_date(check):
    valid = {
        "29/02/2020": date(2020, 2, 29),
        "01/01/0001": date.min,
        "31/12/9999": date.max,
    }
    invalid = [
        None,
        "",
        "29/02/2100",
        "1/2/2020",
        "01/01/0000",
        "01/01/-0001",
        "01/01/2020 ",
    ]
    check(codes.parse_date, valid | dict.fromkeys(invalid))


def test_parse_date_with_custom_formats(check):
    day = date(2020, 3, 5)
    check(
        lambda col: codes.parse_date(col, "yyyy-MM-dd"),
        {"2020-03-05": day, "2020-3-5": None},
    )
    check(
        lambda col: codes.parse_date(col, "d MMM yyyy"),
        {"5 Mar 2020": day, "5 Mar": None},
    )


def test_parse_amount_rounds_half_away_from_zero(check):
    valid = {
        "1,005": "1.01",
        "-1.005": "-1.01",
        " +2 ": "2",
        "0,0049999": "0",
        "-0,004": "0",
    }
    invalid = [None, "", "1,234,56", "2,50 €", ",5", "5,", "1e2", "\t1", "1" * 16]
    check(
        amounts.parse_amount,
        {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_amount_distinguishes_missing_from_invalid(check):
    check(
        lambda col: amounts.parse_amount(col, missing=0),
        {None: 0, "n.c.": None, "3": 3},
    )
    check(
        lambda col: amounts.parse_amount(col, invalid=0),
        {None: None, "n.c.": 0, "3": 3},
    )


def test_total_uses_fallback_for_null_or_non_positive_base(check):
    def compute_total(base):
        return amounts.total_if_positive(base, lit(1), fallback=lit(9))

    check(compute_total, {10: 11, 0: 9, -1: 9, None: 9}, "int")


@pytest.mark.parametrize(
    "encoding", ["windows-1252", "iso-8859-15", "latin-1", "cp850"]
)
def test_decode_text_handles_all_byte_values(check, encoding):
    data = bytes(range(256))
    chars = "".join(
        bytes([byte]).decode(encoding, "ignore") or chr(byte) for byte in data
    )
    check(lambda col: text.decode_text(col, encoding), {data: chars, b"": ""}, "binary")


def test_decode_text_supports_utf8_and_rejects_other_multibyte_encodings(check):
    expected = {"é€".encode(): "é€", b"a\xe9": "a\ufffd"}
    check(lambda col: text.decode_text(col, "UTF8"), expected, "binary")
    with pytest.raises(ValueError, match="single-byte"):
        text.decode_text("cell", "utf-16")


def test_fold_words(check):
    expected = {
        " COMPRIMÉ  laque\u0301": "comprime laque",
        "sous-cutané (Œil)": "sous cutane œil",
    }
    check(text.fold_words, expected)


@pytest.mark.parametrize("size", [4, 1_000_000])
def test_sparse_vector(spark, size):
    df = spark.createDataFrame(
        [([1, 3], [0.1, -2e-300])], "s array<int>, v array<double>"
    )
    (vector,) = df.select(vectors.sparse_vector(size, "s", "v")).first()
    assert vector == Vectors.sparse(size, [1, 3], [0.1, -2e-300])

"""Parse numeric codes and dates from string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    regexp_extract,
    substring,
    try_to_date,
    when,
)

from pharmaloom.functions.columns import ColumnOrName, as_column
from pharmaloom.functions.text import full_match

# Regex for each fixed-width date field, in ISO order.
_DATE_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a bigint.

    Returns null if the input contains whitespace or a fractional part, or overflows.
    """
    return when(full_match(text, "[+-]?[0-9]+"), as_column(text).try_cast("long"))


def extract_id(term: ColumnOrName, min_digits: int = 7, max_digits: int = 13) -> Column:
    """Extract the first run of ``min_digits`` or more digits as a bigint, up to ``max_digits``."""
    return regexp_extract(term, f"[0-9]{{{min_digits},{max_digits}}}", 0).try_cast(
        "long"
    )


def parse_date(text: ColumnOrName, date_format: str = "dd/MM/yyyy") -> Column:
    """Parse a date, returning null unless it is valid and matches ``date_format`` exactly.

    Formats made of dd, MM and yyyy are parsed by position. This is faster than Spark's date parser
    and rejects signed years and year 0, which Spark would accept.
    """
    tokens = re.findall(r"[A-Za-z]+|.", date_format)
    if sorted(token for token in tokens if token not in "/-. ") != sorted(
        _DATE_FIELD_PATTERNS
    ):
        return try_to_date(text, date_format)
    pattern = "".join(_DATE_FIELD_PATTERNS.get(token, f"[{token}]") for token in tokens)
    parts = (
        substring(text, date_format.index(name) + 1, len(name))
        for name in _DATE_FIELD_PATTERNS
    )
    return when(full_match(text, pattern), concat_ws("-", *parts).try_cast("date"))

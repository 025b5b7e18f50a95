"""Parse delimited text with one record per line against a typed schema.

Spark's CSV reader validates only the columns that a query selects, and treats separators after an
unmatched quote as data. This parser splits every line and validates every typed field, so the
accepted and rejected row counts always add up to the input line count.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from pharmaloom.functions.codes import parse_date, parse_integer
from pharmaloom.functions.columns import first_match
from pharmaloom.functions.text import (
    decode_ascii,
    decode_text,
    finish_decoding,
    full_match,
)
from pharmaloom.operators.frames import with_columns_evaluated_once, expand_copies
from pharmaloom.operators.joins import lookup
from pharmaloom.sources.lines import read_lines
from pharmaloom.storage.scratch import materialize


@dataclass(frozen=True)
class DelimitedFormat:
    """Format options for fields with ASCII separators, mapped to the schema by position.

    If ``quote`` is unset, every character except the separator is data. Otherwise, a field that
    starts with a quote extends to the next unescaped quote or the end of the line, and its
    enclosing quotes are stripped. Within quotes, separators are data, and a backslash escapes a
    quote or a backslash. If text follows the closing quote, the field extends to the next
    separator and is kept verbatim.
    """

    schema: StructType
    separator: str = "\t"
    encoding: str = "utf-8"
    date_format: str = "dd/MM/yyyy"
    quote: str | None = None


def read_delimited(
    spark: SparkSession, path: str, file_format: DelimitedFormat, header: bool = False
) -> DataFrame:
    """Read the delimited files at ``path``. If ``header`` is true, skip any header rows."""
    lines = read_lines(spark, path)
    return parse_delimited(
        skip_headers(lines, file_format) if header else lines, file_format
    )


def parse_delimited(lines: DataFrame, file_format: DelimitedFormat) -> DataFrame:
    """Parse each line into the schema's columns, setting ``record`` and ``reason`` if malformed.

    Empty, missing and uncastable fields are null. The reason is ``field_count``, or else the name
    of the first field that fails to cast. ``file_name`` and ``received_at`` are passed through.
    """
    metadata_cols = [
        name for name in ("file_name", "received_at") if name in lines.columns
    ]
    fields = _split_fields(
        decode_ascii("line_bytes", file_format.encoding), file_format
    )
    df = with_columns_evaluated_once(
        lines.select(*metadata_cols, "line_bytes"), _fields=fields
    ).selectExpr(
        *metadata_cols,
        "line_bytes",
        "size(_fields) AS _n_fields",
        *(
            f"nullif(get(_fields, {i}), '') AS _field_{i}"
            for i in range(len(file_format.schema))
        ),
    )
    columns, typed_cols = [], {}
    reject_rules = [(col("_n_fields") != len(file_format.schema), "field_count")]
    for i, field in enumerate(file_format.schema):
        text = col(f"_field_{i}")
        if isinstance(field.dataType, StringType):
            # Finish decoding per field so that column pruning skips unused fields.
            columns.append(
                finish_decoding(text, file_format.encoding).alias(field.name)
            )
        else:
            columns.append(col(field.name))
            typed_cols[field.name] = _cast_field(text, field, file_format.date_format)
            reject_rules.append(
                (col(field.name).isNull() & text.isNotNull(), field.name)
            )
    df = with_columns_evaluated_once(
        df.withColumns(typed_cols), reason=first_match(reject_rules)
    )
    record = when(
        col("reason").isNotNull(), decode_text("line_bytes", file_format.encoding)
    )
    return df.select(*metadata_cols, *columns, record.alias("record"), "reason")


def _split_fields(line: Column, file_format: DelimitedFormat) -> Column:
    separator = _escape_regex(file_format.separator)
    simple_split = split(line, separator)
    if file_format.quote is None:
        return simple_split
    quote = _escape_regex(file_format.quote)
    content_pattern = rf"(?:[^{quote}\\]++|\\[{quote}\\]?)*+"
    field_pattern = (
        rf"(?s){separator}((?:{quote}{content_pattern})?+(?:(?!{separator}).)*+)"
    )
    quoted_pattern = f"{quote}({content_pattern}){quote}?"

    def unquote(text: Column) -> Column:
        content = regexp_replace(
            regexp_extract(text, quoted_pattern, 1), rf"\\([{quote}\\])", "$1"
        )
        return when(full_match(text, quoted_pattern), content).otherwise(text)

    raw_fields = regexp_extract_all(
        concat(lit(file_format.separator), line), lit(field_pattern)
    )
    return when(
        line.contains(file_format.quote), transform(raw_fields, unquote)
    ).otherwise(simple_split)


def _cast_field(text: Column, field: StructField, date_format: str) -> Column:
    if isinstance(field.dataType, IntegralType):
        return parse_integer(text).try_cast(field.dataType)
    if isinstance(field.dataType, DateType):
        return parse_date(text, date_format)
    return text.try_cast(field.dataType)


def _escape_regex(text: str) -> str:
    return re.sub(r"[.$|()\[\]{}^?*+\\]", r"\\\g<0>", text)


def skip_headers(lines: DataFrame, file_format: DelimitedFormat) -> DataFrame:
    """Return ``file_name`` and ``line_bytes`` for all non-header lines.

    A file's first line is a header if its first field matches the first column name, ignoring
    ASCII case. Only candidate headers are shuffled to determine which are first in their file.
    """
    header_pattern = rf"(?i)\A{_escape_regex(file_format.schema.names[0])}(?:{_escape_regex(file_format.separator)}|\z)"
    matches_header = decode_ascii("line_bytes", file_format.encoding).rlike(
        header_pattern
    )
    candidate = when(matches_header, col("line_bytes")).alias("line_bytes")
    line_groups = materialize(
        lines.groupBy("file_name", candidate).agg(
            count("*").alias("n"), F.min("line_id").alias("line_id")
        )
    )
    first_line_ids = line_groups.groupBy("file_name").agg(
        F.min("line_id").alias("first_id")
    )
    n_data_lines = col("n") - (col("line_id") == col("first_id")).cast("long")
    candidate_counts = lookup(
        line_groups.filter(col("line_bytes").isNotNull()), first_line_ids, "file_name"
    ).select("file_name", "line_bytes", n_data_lines.alias("n"))
    data_lines = lines.select("file_name", "line_bytes").filter(~matches_header)
    return data_lines.unionByName(expand_copies(candidate_counts, "n"))

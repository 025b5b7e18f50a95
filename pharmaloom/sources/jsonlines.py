"""Strict line-by-line parsing of JSON Lines.

A line is valid only if it is exactly one standard JSON object. Duplicate keys take the last value.
No schema is inferred across lines, so an irregular line never affects how another is parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    col,
    collect_list,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from pharmaloom.functions.columns import first_match, total
from pharmaloom.functions.text import full_match
from pharmaloom.operators.frames import with_columns_evaluated_once, with_totals

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+'

# Capture only what is needed to validate a line and identify its types: full field names, the
# quotes around other strings and the first digit of each number.
_SHAPE_PATTERN = rf'("{_STRING_BODY}"[ \t]*:)|("){_STRING_BODY}(")|([1-9])[0-9]+'

# JSON types keyed by a value's first character, after strings have been prefixed with "s".
_JSON_TYPES_BY_PREFIX = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_objects(lines: DataFrame, field_names: Sequence[str] = ()) -> DataFrame:
    """Keep valid JSON object lines and extract the top-level ``field_names`` as string columns.

    Strings are unescaped, other values are returned as JSON, and null or missing fields are null.
    """
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*field_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    candidates = lines.filter(_is_single_object(col("line_text")))
    parsed_df = with_columns_evaluated_once(
        candidates, _object=from_json("line_text", schema, options)
    )
    return parsed_df.filter(col("_object")[_CORRUPT_RECORD_COLUMN].isNull()).select(
        *lines.columns, *(col("_object")[name].alias(name) for name in field_names)
    )


def _is_single_object(text: Column) -> Column:
    """Check that the opening brace closes at the end of the line; Spark ignores trailing text."""
    flat_object_pattern = r"[ \t]*\{[^}]*\}[ \t]*"
    braces = split(regexp_replace(text, rf'"{_STRING_BODY}"|[^{{}}]', ""), "")

    def update_depth(depth: Column, brace: Column) -> Column:
        return when(depth > 0, when(brace == "{", depth + 1).otherwise(depth - 1))

    closes_at_end = (
        aggregate(F.slice(braces, 2, length(text)), lit(1), update_depth) == 0
    )
    return full_match(text, flat_object_pattern) | (
        full_match(text, r"(?s)[ \t]*+\{.*\}[ \t]*+") & closes_at_end
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines (``n_lines``) for each top-level ``member_name`` and ``json_type``.

    ``n_absent`` counts the objects missing that field. Lines that differ only in their values are
    grouped and parsed once.
    """
    shape_counts = lines.groupBy(
        regexp_replace("line_text", _SHAPE_PATTERN, "$1$2$3$4").alias("shape")
    ).count()
    prefixed_json = regexp_replace("line_text", f'"({_STRING_BODY})"', '"s$1"')
    objects = parse_json_objects(
        with_columns_evaluated_once(shape_counts, line_text=col("shape"))
    ).select(
        "count",
        from_json(prefixed_json, "map<string,string>", _STRICT_JSON_OPTIONS).alias(
            "members"
        ),
    )
    reversed_df = with_columns_evaluated_once(
        objects,
        entries=reverse(map_entries("members")),
        names=reverse(map_keys("members")),
    )
    deduplicated_entries = F.filter(
        "entries", lambda entry, i: array_position("names", entry["key"]) == i + 1
    )
    # Append a null sentinel entry to each object to count objects in the same pass.
    entries = reversed_df.select(
        "count", inline(array_append(deduplicated_entries, lit(None)))
    )
    value = col("value")
    json_type = first_match(
        [
            (value.isNull(), "null"),
            *(
                (value.startswith(prefix), name)
                for prefix, name in _JSON_TYPES_BY_PREFIX.items()
            ),
            (full_match(value, "-?[0-9]+"), "integer"),
        ],
        "number",
    )
    field_stats = (
        entries.groupBy("key", json_type.alias("json_type"))
        .agg(F.sum("count").alias("n_lines"))
        .groupBy("key")
        .agg(
            F.sum("n_lines").alias("n_present"),
            collect_list(struct("json_type", "n_lines")).alias("types"),
        )
    )
    return (
        with_totals(field_stats, n_objects=total("n_present", col("key").isNull()))
        .filter(col("key").isNotNull())
        .select(
            substr("key", lit(2)).alias("member_name"),
            inline("types"),
            (col("n_objects") - col("n_present")).alias("n_absent"),
        )
    )

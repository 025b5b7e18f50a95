"""Schema-agnostic column helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    xxhash64,
)

from pharmaloom.functions.columns import ColumnOrName, as_column


def sanitize_text(text: ColumnOrName) -> Column:
    """Convert ``text`` to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def content_hash(df: DataFrame, seed: int = 0) -> Column:
    """Compute a 64-bit hash of all columns. Types that Spark can't hash are cast to string."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = (
            quoted_col(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted_col(name)
        )
        hash_inputs += [value.isNull(), value]
    return xxhash64(lit(seed), *hash_inputs)


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1). The mapping is monotonically non-decreasing."""
    return (shiftright(hash_value, 11) + 2**52) / float(2**53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor).cast("long"))


def unpack_struct(df: DataFrame, struct_col: str, **results: Column) -> DataFrame:
    """Select the fields of ``struct_col`` as top-level columns, followed by ``results``."""
    names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(col(struct_col)[name].alias(name) for name in names),
        *(value.alias(name) for name, value in results.items()),
    )

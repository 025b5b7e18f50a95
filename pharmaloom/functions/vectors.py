"""Column expressions that build and inspect MLlib vectors without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    from_json,
    get,
    lit,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from pharmaloom.functions.columns import ColumnOrName, as_column, record

MAX_VECTOR_SIZE = 2**31 - 1


def sparse_vector(size: int, indices: ColumnOrName, values: ColumnOrName) -> Column:
    """Build a sparse vector from arrays of ascending ``indices`` and their ``values``.

    Spark can't cast a struct to a vector, so this round-trips through JSON.
    """
    fields = record(
        type=0, size=size, indices=as_column(indices), values=as_column(values)
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(record(vector=fields)), schema)["vector"]


def one_hot_vector(size: int, index: ColumnOrName) -> Column:
    """Build a sparse vector with a 1 at ``index``, or all zeros if ``index`` is null."""
    indices = array_compact(array(index))
    return sparse_vector(size, indices, array_repeat(lit(1.0), F.size(indices)))


def sparse_size(vector: ColumnOrName) -> Column:
    return unwrap_udt(vector)["size"]


def one_hot_index(vector: ColumnOrName) -> Column:
    """Return the index of the 1 in a :func:`one_hot_vector`, or null if there is none."""
    return get(unwrap_udt(vector)["indices"], 0)


def entries(vector: ColumnOrName) -> Column:
    """Return the non-zero entries as (``slot``, ``slot_value``) structs, without densifying."""
    unwrapped = unwrap_udt(vector)

    def to_entry(value: Column, pos: Column) -> Column:
        return record(
            slot=coalesce(get(unwrapped["indices"], pos), pos), slot_value=value
        )

    return F.filter(
        transform(unwrapped["values"], to_entry), lambda x: x["slot_value"] != 0
    )

"""Helpers for running NumPy code on text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pharmaloom.llm.columns import content_hash, unique_column_name
from pharmaloom.storage.sizes import estimated_bytes

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def with_arrow_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    Only ``inputs`` are sent to Python. Batches are sliced by the value lengths of the first input.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in slice_arrays(batch.flatten(), slice_bytes):
                results = zip(compute(*arrays), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in results],
                    fields=fields,
                )
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    compute_udf = arrow_udf(compute_batches, output_schema).asNondeterministic()
    result_col = unique_column_name(docs, "_result")
    return (
        repartition_small_input(docs)
        .withColumn(result_col, compute_udf(struct(*inputs)))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def slice_arrays(
    arrays: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice parallel arrays, limiting the first to ``size`` bytes or list items plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(arrays[0].type) else pc.binary_length
    )
    lengths = length_fn(arrays[0]).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(lengths)]
    ):
        yield [array[start:stop] for array in arrays]


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores, as processing far outweighs shuffle cost."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not docs.isStreaming
        and estimated_bytes(docs) < n_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    if is_small and 0 < len(docs.inputFiles()) < n_cores:
        return docs.repartition(n_cores, content_hash(docs))
    return docs

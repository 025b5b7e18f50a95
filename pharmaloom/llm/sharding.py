"""Deterministic shuffling into shards of equal row counts, using only built-in Spark functions.

Rows are numbered in key order, and a keyed permutation maps each row number to its shuffled
position. The shard and slot are the remainder and quotient of that position by the shard count. The
permutation is a Feistel network over a rectangular domain just large enough for all rows.
Out-of-range values are permuted again until in range (cycle walking; Black and Rogaway, 2002).

A row's position can therefore be computed from its row number alone, and vice versa, so a data
loader can find the next row or resume from any position without a permutation lookup table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pharmaloom.llm.columns import content_hash, integer_divide, unpack_struct
from pharmaloom.operators.ranking import add_row_numbers
from pharmaloom.storage.files import publish, require_path_absent


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers from 0 to ``size`` - 1, determined by ``seed``."""

    size: int
    seed: int = 0
    n_rounds: int = 8

    @property
    def height(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    @property
    def width(self) -> int:
        return max(-(-self.size // self.height), 1)

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""

        def apply_round(value: Column, key: Column) -> Column:
            left = integer_divide(value, self.width)
            right = value % self.width
            return right * self.height + (left + self._offset(key, right)) % self.height

        return self._walk(row_number, apply_round, list(range(self.n_rounds)))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""

        def invert_round(value: Column, key: Column) -> Column:
            right = integer_divide(value, self.height)
            mixed = value % self.height
            return (
                pmod(mixed - self._offset(key, right), self.height) * self.width + right
            )

        return self._walk(position, invert_round, list(reversed(range(self.n_rounds))))

    def _offset(self, key: Column, half: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), key, half), self.height)

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_keys: list[int],
    ) -> Column:
        def permute(value: Column) -> Column:
            return aggregate(lit(round_keys), value, round_fn)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        def cycle_walk(value: Column) -> Column:
            # A cycle visits each out-of-range value at most once, and their count is less than one
            # side of the rectangular domain. Very few rows take this branch.
            steps = array_repeat(value, self.height * self.width - self.size)
            return when(value < self.size, value).otherwise(
                aggregate(steps, value, permute_if_out_of_range)
            )

        return aggregate(lit(round_keys), start.cast("long"), round_fn, cycle_walk)


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number`` (ordered by ``keys``), ``shard`` and ``slot`` (index within the shard).

    All three are zero-based and contiguous, and shard row counts differ by at most one regardless
    of the data. Null keys sort first. Ties are broken by a hash of the other columns, and exact
    duplicates each get their own position.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_keys = {f"key_{i}": col(key) for i, key in enumerate(keys)}
    sort_keys["tie"] = content_hash(docs)
    # Exact duplicates are interchangeable, so those from different partitions needn't go to the
    # same task. The partition id is stable across task retries.
    sort_keys["partition"] = spark_partition_id()
    packed = docs.select(
        struct("*").alias("doc"),
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    numbered, n_rows = add_row_numbers(packed, list(sort_keys), "row_number")
    position = FeistelPermutation(n_rows, seed).forward(col("row_number"))
    return unpack_struct(
        numbered.withColumn("position", position),
        "doc",
        row_number=col("row_number"),
        shard=(col("position") % n_shards).cast("int"),
        slot=integer_divide(col("position"), n_shards),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition per shard; reading its files by name gives slot order.

    A large shard is written by multiple tasks. ``path`` must not already exist, and appears only
    once the write is complete.
    """
    require_path_absent(sharded.sparkSession, path)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    publish(sharded.sparkSession, path, ordered.write.partitionBy("shard").parquet)

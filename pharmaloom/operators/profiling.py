"""Exact column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pharmaloom.functions.amounts import MONEY_SUM_TYPE, parse_amount
from pharmaloom.functions.columns import explode_structs, first_match, record, total
from pharmaloom.operators.frames import literal_table, union_all, with_totals


def profile_nulls(df: DataFrame) -> DataFrame:
    """For each column, count nulls, rows where it is the only null, and distinct values."""
    n_nulls = sum(col(name).isNull().cast("int") for name in df.columns)
    unpivoted = df.withColumn("_has_one_null", n_nulls == 1).select(
        "_has_one_null",
        explode_structs(
            record(column_name=name, cell=col(name).cast("string"))
            for name in df.columns
        ),
    )
    value_counts = unpivoted.groupBy("column_name", "cell").agg(
        count("*").alias("n"), count_if("_has_one_null").alias("n_alone")
    )
    column_names = literal_table(df.sparkSession, zip(df.columns), "column_name string")
    is_null = col("cell").isNull()
    return (
        union_all([value_counts, column_names])
        .groupBy("column_name")
        .agg(
            total("n", is_null).alias("n_null"),
            total("n_alone", is_null).alias("n_only_null"),
            count("cell").alias("n_distinct"),
        )
    )


def profile_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as amounts and report count, min, max and sum per column and outcome."""
    unpivoted = df.select(
        explode_structs(record(column_name=name, cell=col(name)) for name in columns)
    )
    amount = col("amount")
    outcome = first_match(
        [
            (col("cell").isNull(), "missing"),
            (amount.isNull(), "junk"),
            (amount < 0, "negative"),
            (amount == 0, "zero"),
        ],
        "positive",
    )
    return (
        unpivoted.withColumn("amount", parse_amount("cell"))
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            count("*").alias("n_cells"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            F.sum(amount.cast(MONEY_SUM_TYPE)).alias("sum_amount"),
        )
    )


def compute_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` for each distinct value of ``column``, including null."""
    counts = df.groupBy(column).agg(count("*").alias("n_rows"))
    counts = with_totals(counts, n_all=F.sum("n_rows"))
    return counts.select(
        column, "n_rows", (col("n_rows") / col("n_all")).alias("row_share")
    )

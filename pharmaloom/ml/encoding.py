"""Categorical encoders that keep vocabularies in DataFrames to scale beyond single-node memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from pharmaloom.functions.columns import record, total
from pharmaloom.functions.vectors import MAX_VECTOR_SIZE, one_hot_vector
from pharmaloom.operators.frames import union_all, with_totals
from pharmaloom.operators.joins import lookup
from pharmaloom.operators.ranking import add_row_numbers


def index_by_frequency(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return distinct non-null values with ``n_rows`` and a zero-based ``index``, and their count.

    Values are ordered by descending frequency, then by string value, as in ``StringIndexer``.
    """
    counts_df = (
        df.na.drop(subset=[column]).groupBy(column).agg(count("*").alias("n_rows"))
    )
    return add_row_numbers(
        counts_df, [desc("n_rows"), col(column).cast("string")], "index"
    )


def index_by_value(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Return distinct non-null values with an ``index`` assigned in ascending order."""
    values_df = df.select(column).na.drop().distinct()
    return add_row_numbers(values_df, [column], "index", start)[0]


def encode_one_hot(df: DataFrame, column: str, compact: bool = True) -> DataFrame:
    """One-hot encode ``column`` as a sparse ``features`` vector, dropping rows where it is null.

    With ``compact``, each observed value is indexed by :func:`index_by_frequency`. Otherwise the
    value itself is the index and must be non-negative; the largest is encoded as a zero vector.
    """
    if compact:
        vocabulary_df, size = index_by_frequency(df, column)
    else:
        min_value, size = df.agg(F.min(column), coalesce(F.max(column), lit(0))).first()
        if min_value is not None and min_value < 0:
            raise ValueError(
                f"The {column} {min_value} can't be a position in a vector"
            )
        slot = when(col(column) < size, col(column))
        vocabulary_df = df.select(column).distinct().withColumn("index", slot)
    if size > MAX_VECTOR_SIZE:
        raise ValueError(f"A vector can't have the {size} slots that {column} needs")
    vectors_df = vocabulary_df.select(
        column, one_hot_vector(size, "index").alias("features")
    )
    return lookup(df, vectors_df, column, "inner").select(*df.columns, "features")


def index_categorical_features(
    points_df: DataFrame, n_features: int, max_categories: int
) -> DataFrame:
    """Index the values of each vector slot that has at most ``max_categories`` distinct values.

    ``points_df`` lists non-zero features in ``slots`` and ``values``. Zero, when present, gets
    ``category_index`` 0 to preserve sparsity. Continuous slots produce one row with a null value.
    """
    slot = col("slot")
    value = col("slot_value")
    n_points = col("n_points")
    # Append a null sentinel entry to each point to count the points in the same pass.
    entries_df = points_df.select(
        inline(array_append(arrays_zip("slots", "values"), lit(None)))
    )
    counts_df = entries_df.toDF("slot", "slot_value").groupBy(slot, value).count()
    # max_categories + 1 values prove a slot is continuous; Spark applies the limit before shuffling.
    rank = row_number().over(Window.partitionBy(slot).orderBy(value))
    lowest_values_df = counts_df.withColumn("rank", rank).filter(
        col("rank") <= max_categories + 1
    )
    all_slots_df = points_df.sparkSession.range(n_features).select(
        col("id").cast("int").alias("slot")
    )
    category = when(value.isNotNull(), record(slot_value=value, n_points=col("count")))
    slot_stats_df = (
        union_all([lowest_values_df, all_slots_df])
        .groupBy(slot)
        .agg(
            sort_array(collect_list(category)).alias("written"),
            total("count").alias("n"),
        )
    )
    n_all = col("n_all")
    zero_category = record(slot_value=0.0, n_points=n_all - col("n"))
    categories = F.filter(
        array_prepend("written", zero_category), lambda x: x["n_points"] > 0
    )
    continuous = array(record(slot_value=lit(None).cast("double"), n_points=n_all))
    slot_entries = when(F.size(categories) <= max_categories, categories).otherwise(
        continuous
    )
    return (
        with_totals(slot_stats_df, n_all=total("n", slot.isNull()))
        .filter(slot.isNotNull() & (n_all > 0))
        .select(slot, posexplode(slot_entries))
        .select(slot, "pos", "col.*")
        .select(
            slot,
            when(value.isNotNull(), col("pos")).alias("category_index"),
            value,
            n_points,
        )
    )

"""Encode raw columns as feature vectors for decision trees.

Category encodings are stored in lookup tables and joined to the input, so columns can have
unbounded cardinality.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    getbit,
    lit,
    posexplode,
    size,
    sort_array,
)

from pharmaloom.functions.columns import all_of, most_frequent, record
from pharmaloom.functions.vectors import one_hot_vector, sparse_vector
from pharmaloom.operators.joins import lookup
from pharmaloom.operators.ranking import exact_quantiles, add_row_numbers_small
from pharmaloom.storage.scratch import materialize

N_BINS = 32

# A value is flagged as mixed if its most frequent label covers less than this fraction of its rows.
_DOMINANT_LABEL_SHARE = 0.75


@dataclass(frozen=True)
class TreeSpec:
    """Label, features and depth of a tree. Null is its own category, or 0 in numeric columns.

    ``categorical`` columns split on a single value. ``grouped`` columns split on a set of values,
    grouped by their dominant labels within one value of the first categorical column (the
    context). ``numeric`` columns split on one of their 32-quantiles.
    """

    label: str
    categorical: tuple[str, ...] = ()
    grouped: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    max_depth: int = 5

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.categorical, *self.grouped, *self.numeric)


@dataclass(frozen=True)
class ColumnEncoding:
    """Feature vector layout: a slot range per ``codes`` column, then a slot per ``bounds`` column.

    Each table in ``codes`` maps a ``value``, wrapped in a struct for null-safe joins, to a sparse
    binary ``code`` whose size is given by ``widths``. Unmatched values become zero vectors. Numeric
    values become the number of ``bounds`` they exceed, or are left unbinned if the bounds are None.
    """

    codes: dict[str, DataFrame]
    widths: dict[str, int]
    bounds: dict[str, list[str] | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and ``_is_coded``, which is true if every ``codes`` lookup matched."""
        columns = df.columns
        feature_exprs = {}
        match_flags = []
        for name, codes_df in self.codes.items():
            keyed_df = df.withColumn(
                "_value", null_safe_key(name).cast(codes_df.schema["value"].dataType)
            )
            df = lookup(keyed_df, codes_df.toDF("_value", f"_code_{name}"), "_value")
            zero_vector = one_hot_vector(self.widths[name], lit(None).cast("int"))
            metadata = {"ml_attr": {"num_attrs": self.widths[name]}}
            feature_exprs[name] = coalesce(f"_code_{name}", zero_vector).alias(
                f"_part_{name}", metadata=metadata
            )
            match_flags.append(col(f"_code_{name}").isNotNull())
        for name in self.bounds:
            feature_exprs[name] = (
                self.number(df, name).cast("double").alias(f"_part_{name}")
            )
        input_columns = [f"_part_{name}" for name in feature_exprs]
        df = df.select(
            *columns, all_of(match_flags).alias("_is_coded"), *feature_exprs.values()
        )
        return (
            VectorAssembler(inputCols=input_columns, outputCol="features")
            .transform(df)
            .drop(*input_columns)
        )

    def number(self, df: DataFrame, name: str) -> Column:
        value_sql = f"coalesce(`{name}`, 0)"
        bounds = self.bounds[name]
        if bounds is None:
            return expr(value_sql)
        dtype = df.selectExpr(value_sql).schema[0].dataType.simpleString()
        return expr(
            " + ".join(
                f"int({value_sql} > CAST('{bound}' AS {dtype}))" for bound in bounds
            )
            or "0"
        )

    def column_at(self, slot: int) -> tuple[str, int]:
        """Return a slot's source column and its offset within that column's slot range."""
        for name, width in (self.widths | dict.fromkeys(self.bounds, 1)).items():
            if slot < width:
                return name, slot
            slot -= width
        raise IndexError("The vector has no such slot")


def null_safe_key(column: str) -> Column:
    return record(value=col(column))


def fit_bin_boundaries(examples_df: DataFrame, column: str) -> list[str]:
    """Return the distinct 32-quantiles of a column, as strings to preserve precision."""
    value = coalesce(column, lit(0)).alias("value")
    values_df = examples_df.select(lit(0).alias("all"), value, "n_rows")
    fractions = [Fraction(step, N_BINS) for step in range(1, N_BINS)]
    quantiles_df = exact_quantiles(values_df, "all", "value", "n_rows", fractions)
    bounds_row = quantiles_df.select(
        array_distinct("quantiles").cast("array<string>")
    ).first()
    return bounds_row[0] if bounds_row else []


def fit_category_codes(
    examples_df: DataFrame,
    spec: TreeSpec,
    labels_df: DataFrame | None = None,
    n_labels: int = 0,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Fit an encoding's ``codes`` and ``widths``. Grouped columns need an indexed ``labels_df``."""
    codes, widths = {}, {}
    with_context_df = examples_df.withColumn("_context", lit(0))
    n_contexts = 1
    for name in spec.categorical:
        vocabulary_df, n_values = index_by_weight(
            examples_df, null_safe_key(name).alias("value")
        )
        widths[name] = max(n_values, 1)
        codes[name] = vocabulary_df.select(
            "value", one_hot_vector(widths[name], "index").alias("code")
        )
        if spec.grouped and name == spec.categorical[0]:
            keyed_df = examples_df.withColumn("_value", null_safe_key(name))
            with_context_df = lookup(
                keyed_df, vocabulary_df.toDF("_value", "_context"), "_value"
            )
            n_contexts = widths[name]
    if spec.grouped:
        counts_df = materialize(
            lookup(with_context_df, labels_df.toDF(spec.label, "_label"), spec.label)
        )
        n_bits = (n_labels - 1).bit_length()
        for name in spec.grouped:
            codes[name] = _encode_dominant_labels(counts_df, name, n_contexts, n_bits)
            widths[name] = n_contexts * (n_bits + 1)
    return codes, widths


def index_by_weight(examples_df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Return distinct values indexed by descending weight, then by value, and their count."""
    counts_df = examples_df.groupBy(value.alias("value")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    indexed_df, n_values = add_row_numbers_small(
        counts_df, [desc("n_rows"), "value"], "index"
    )
    return indexed_df.select("value", col("index").cast("int")), n_values


def _encode_dominant_labels(
    counts_df: DataFrame, column: str, n_contexts: int, n_bits: int
) -> DataFrame:
    """Encode each value's dominant label per context, omitting values whose code is all zeros.

    A context's first ``n_bits`` slots hold the XOR of the value's and the context's dominant label
    indices, so splitting on one bit halves the labels. The last slot flags a value with mixed
    labels. A value unseen in a context has zeros there and follows that context's majority.
    """
    n_rows = F.sum("n_rows").alias("n_rows")
    dominant_label = most_frequent("_label", "n_rows")
    by_context = counts_df.groupBy("_context", "_label").agg(n_rows).groupBy("_context")
    value_labels_df = (
        counts_df.groupBy(null_safe_key(column).alias("value"), "_context", "_label")
        .agg(n_rows)
        .groupBy("value", "_context")
        .agg(
            dominant_label.alias("label"),
            (F.max("n_rows") / F.sum("n_rows")).alias("share"),
        )
    )
    label_xor = col("label").bitwiseXOR(col("usual"))
    flags = [getbit(label_xor, lit(bit)) == 1 for bit in range(n_bits)]
    flags.append(col("share") < _DOMINANT_LABEL_SHARE)
    slots = sort_array(collect_list(col("_context") * len(flags) + col("place")))
    ones = array_repeat(lit(1.0), size("slots"))
    code = sparse_vector(n_contexts * len(flags), "slots", ones)
    return materialize(
        lookup(
            value_labels_df, by_context.agg(dominant_label.alias("usual")), "_context"
        )
        .select("value", "_context", posexplode(array(*flags)).alias("place", "is_set"))
        .filter("is_set")
        .groupBy("value")
        .agg(slots.alias("slots"))
        .select("value", code.alias("code"))
    )

"""Cluster tables by a hash bucket of their key so that key lookups avoid a full scan.

The bucket is a regular column that the files are sorted by. Parquet stores a Bloom filter per row
group and min/max statistics per page for it, so a bucket filter skips non-matching data without
needing a partition directory per bucket.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, lit, pmod, xxhash64

BUCKET_COLUMN = "key_bucket"
N_BUCKETS = 16_384


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, pmod(xxhash64(key), N_BUCKETS).cast("int"))


def create_partitioned_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_cols``, clustering by the bucket column if any."""
    if BUCKET_COLUMN not in df.columns:
        return df.write.partitionBy(*partition_cols)
    # Rebalancing colocates each bucket's rows in one file, unless it is too large for one task.
    sorted_df = df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
        *partition_cols, BUCKET_COLUMN
    )
    bloom_filter_options = {
        f"parquet.bloom.filter.expected.ndv#{BUCKET_COLUMN}": N_BUCKETS
    }
    return sorted_df.write.partitionBy(*partition_cols).options(**bloom_filter_options)


def build_bucket_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches a superset of the stored rows whose key occurs in ``df``."""
    buckets = [
        bucket
        for (bucket,) in with_bucket(df, key).select(BUCKET_COLUMN).distinct().collect()
    ]
    if 2 * len(buckets) > N_BUCKETS:
        return lit(True)
    return expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets) or [-1]))})")

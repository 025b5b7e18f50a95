"""Detect near-duplicates with SimHash, pruning candidate pairs by the pigeonring principle.

Each text gets a 64-bit fingerprint, and similar texts have a small Hamming distance (Charikar,
2002). The bits are split into m segments arranged in a ring. If two fingerprints differ in at most
d bits, there is a starting segment from which every chain of l consecutive segments contains at
most l*d/m differing bits (Qin and Xiao, 2018). This property is used in two places:

- Candidate generation: the distance budgets of short chains force some segments to match exactly.
  These form the bucket keys, which are 32 bits wide by default, compared with 16 under the
  pigeonhole principle.
- Candidate filtering: within a bucket, a pair is dropped at the first chain that exceeds its
  budget. Only pairs that pass every chain get the full Hamming distance check.

No matches are missed, and no task has to hold an entire group. Exact duplicates are collapsed into
one fingerprint, and oversized buckets are split on additional bits until they fit. Each task emits
a spanning forest of its matches instead of every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from pharmaloom.functions.columns import explode_structs, record
from pharmaloom.llm.batches import with_arrow_columns
from pharmaloom.llm.columns import content_hash, sanitize_text, unpack_struct
from pharmaloom.llm.words import runs, normalize_whitespace
from pharmaloom.operators.frames import fan_out, literal_table, union_all
from pharmaloom.operators.graphs import connected_components
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize, materialize_counting

N_BITS = 64
HASH_SEED = 42

_SHINGLES_AT_A_TIME = 1 << 15


@dataclass(frozen=True)
class Pigeonring:
    """Search configuration for finding fingerprints within Hamming distance ``max_distance``.

    The other settings affect performance but not results. Bucket keys are built from chains of up
    to ``key_chain`` segments: longer chains mean more keys per fingerprint and smaller buckets. The
    defaults produce 24 keys of 32 bits, suitable for up to about 10**11 distinct fingerprints.
    Buckets with more than ``max_bucket`` fingerprints are split.
    """

    max_distance: int = 3
    n_segments: int = 8
    key_chain: int = 5
    max_bucket: int = 512

    def __post_init__(self):
        if not (0 <= self.max_distance < self.n_segments <= N_BITS):
            raise ValueError("n_segments must be above max_distance, and at most 64")
        if not 1 <= self.key_chain <= self.n_segments:
            raise ValueError("key_chain must be from 1 to n_segments")
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "max_bucket must be at least 2 to the power of max_distance"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def segments(self, start: int) -> list[int]:
        """Return the segment bit masks in ring order, beginning at ``start``."""
        boundaries = (N_BITS * i // self.n_segments for i in range(self.n_segments + 1))
        masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        return masks[start:] + masks[:start]

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield (start, mask) pairs. Fingerprints within the chain budgets match on some mask."""
        for excluded in combinations(
            range(self.key_chain), self.budget(self.key_chain)
        ):
            if all(
                n_before < self.budget(position + 1)
                for n_before, position in enumerate(excluded)
            ):
                for start in range(self.n_segments):
                    chain = self.segments(start)[: self.key_chain]
                    yield start, sum(chain) - sum(
                        chain[position] for position in excluded
                    )

    def finer_masks(self, mask: int) -> list[int]:
        """Return wider masks such that each near-duplicate pair in a bucket matches on one."""
        unused_bits = [1 << bit for bit in range(N_BITS) if not mask >> bit & 1]
        n_parts = self.max_distance + 1
        return [mask | sum(unused_bits[part::n_parts]) for part in range(n_parts)]

    def chains(self) -> np.ndarray:
        """Return the bit masks of all chains, indexed by ``[length - 1, start]``."""
        rotations = [self.segments(start) for start in range(self.n_segments)]
        return np.cumsum(np.array(rotations, np.uint64), axis=1).T


def simhash(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the bits set in more than half of a text's XXH64 shingle hashes.

    Shingles are all sequences of ``shingle_words`` consecutive words, including duplicates, with
    ASCII letters lowercased and words separated by a single space. A shorter text forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return with_arrow_columns(
        docs,
        partial(_compute_simhashes, shingle_words),
        "fingerprint bigint",
        sanitize_text(text),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: Pigeonring = Pigeonring(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's minimum key).

    Grouping is transitive, so a group may contain dissimilar texts. Texts with no words, including
    nulls, are duplicates of each other. A null key is the minimum only if its group has no other.
    """
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    hashed_df = materialize(simhash(texts, shingle_words).drop("text"))
    fingerprints = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    )
    components = connected_components(build_similarity_edges(fingerprints, ring))
    members = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    min_keys = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("first_key").alias("least_key"))
    )
    component_ids = lookup(members, min_keys, "component").select(
        "fingerprint", coalesce("least_key", "first_key").alias("component_id")
    )
    result_df = lookup(hashed_df, component_ids, "fingerprint")
    return result_df.select(col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: Pigeonring = Pigeonring(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, with all its columns.

    The row with the minimum key is kept. Null keys sort last, and ties are broken by a hash of the
    row. Identical rows are deduplicated to a single copy.
    """
    identity = record(
        is_null=col(key).isNull(), key=col(key), content=content_hash(docs)
    )
    # Materializing makes all fields nullable; match that type here to avoid a cast in the join.
    identity = identity.cast(docs.select(identity).schema[0].dataType.simpleString())
    keyed_df = docs.select(
        identity.alias("identity"), col(text).alias("text"), struct("*").alias("doc")
    )
    groups = group_near_duplicates(keyed_df, shingle_words, ring, "identity")
    canonical_ids = (
        groups.filter(col("identity") == col("component_id"))
        .select("identity")
        .distinct()
    )
    # The join reuses this partitioning, so the texts are shuffled only once.
    deduplicated_df = keyed_df.drop("text").dropDuplicates(["identity"])
    return unpack_struct(deduplicated_df.join(canonical_ids, "identity"), "doc")


def build_similarity_edges(
    fingerprints: DataFrame, ring: Pigeonring = Pigeonring()
) -> DataFrame:
    """Build (``source``, ``target``) edges between distinct ``fingerprint`` values.

    The edges have the same connected components as the full set of near-duplicate pairs.
    """
    keys = (
        record(start=start, mask=lit(_to_signed_int64(mask)).cast("long"))
        for start, mask in ring.keys()
    )
    entries = fingerprints.select("fingerprint", explode_structs(keys))
    small_bucket_dfs = []
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    while True:
        entries = entries.withColumn("bucket", xxhash64("start", "mask", masked_bits))
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_df, n_oversized = materialize_counting(
            bucket_sizes.filter(col("count") > ring.max_bucket)
        )
        if n_oversized == 0:
            break
        small_bucket_dfs.append(lookup(entries, oversized_df, "bucket", "left_anti"))
        entries = _split_buckets(
            materialize(lookup(entries, oversized_df, "bucket", "left_semi")), ring
        )
    buckets = union_all([*small_bucket_dfs, entries]).select(
        "bucket", "start", "fingerprint"
    )
    partitioned_df = fan_out(buckets, "bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        partial(_iter_spanning_forests, ring), "source bigint, target bigint"
    )


def _split_buckets(entries: DataFrame, ring: Pigeonring) -> DataFrame:
    """Re-key each fingerprint with finer masks. The number of masks depends only on ``ring``."""
    masks = [mask for (mask,) in entries.select("mask").distinct().collect()]
    mask_pairs = [
        (mask, _to_signed_int64(wider))
        for mask in masks
        for wider in ring.finer_masks(mask)
    ]
    masks_df = literal_table(
        entries.sparkSession, mask_pairs, "mask bigint, wider bigint"
    )
    split_df = entries.join(broadcast(masks_df), "mask").select(
        "fingerprint", "start", "wider"
    )
    return materialize(split_df.withColumnRenamed("wider", "mask").distinct())


def _to_signed_int64(mask: int) -> int:
    return (mask + 2**63) % 2**64 - 2**63


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    data, rows, starts, ends = normalize_whitespace(texts)
    data = data.lower()
    word_offsets, word_counts = runs(rows)
    fingerprints = np.zeros((len(texts), N_BITS // 8), np.uint8)
    for row, offset, n_words in zip(
        rows[word_offsets].tolist(), word_offsets.tolist(), word_counts.tolist()
    ):
        overlap = min(shingle_words, n_words) - 1
        bit_counts = np.zeros(N_BITS, np.int64)
        for chunk_start in range(
            offset, offset + n_words - overlap, _SHINGLES_AT_A_TIME
        ):
            chunk_end = min(
                chunk_start + _SHINGLES_AT_A_TIME, offset + n_words - overlap
            )
            spans = zip(
                starts[chunk_start:chunk_end].tolist(),
                ends[chunk_start + overlap : chunk_end + overlap].tolist(),
            )
            shingles = [data[start:end] for start, end in spans]
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, N_BITS)
                .sum(0, np.uint16)
            )
        fingerprints[row] = np.packbits(2 * bit_counts > n_words - overlap)
    return [fingerprints.view("<i8").ravel()]


def _iter_spanning_forests(
    ring: Pigeonring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges from batches sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        n_complete = np.searchsorted(entries[0], entries[0, -1])
        yield _build_spanning_forest(ring, *entries[:, :n_complete])
        pending = entries[:, n_complete:]
    yield _build_spanning_forest(ring, *pending)


def _build_spanning_forest(
    ring: Pigeonring, buckets: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Build a spanning forest of each bucket's matches, comparing entries at increasing offsets."""
    chains = ring.chains()
    bits = fingerprints.astype(np.uint64)
    bucket_offsets, bucket_sizes = runs(buckets)
    roots = np.arange(len(buckets))
    n_following = np.repeat(bucket_offsets + bucket_sizes, bucket_sizes) - roots - 1
    for offset in range(1, bucket_sizes.max(initial=0)):
        left = np.flatnonzero(n_following >= offset)
        left = left[roots[left] != roots[left + offset]]
        diff_bits = bits[left] ^ bits[left + offset]
        for length, chain in enumerate(chains[:-1], 1):
            within_budget = np.bitwise_count(
                diff_bits & chain[starts[left]]
            ) <= ring.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_roots(roots, left, left + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"source": fingerprints[non_roots], "target": fingerprints[roots[non_roots]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (``left``, ``right``) pair with union-find and return every entry's root."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        root_pairs = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

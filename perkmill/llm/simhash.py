"""Near-duplicate detection with 64-bit SimHash (Charikar, 2002) and exact Hamming distance search.

If two fingerprints differ in at most k bits and are split into ``k // 2 + 1`` segments, one segment
differs in at most one bit. So every segment is indexed once for each of its bits, with that bit as
a wildcard, and an equi-join on these signatures finds all candidate pairs, which are then verified
(the deletion variants of Zhang et al., "HmSearch", 2013).

Fingerprints are deduplicated first. Signature buckets that are still oversized skip the self-join:
their fingerprints are linked through variants of all 64 bits, at a fixed cost per fingerprint.

Both sides of every join grow with the corpus, so all are sort-merge joins. Spark estimates the size
of exploded rows from the source file, and would otherwise broadcast a table 64 times its estimate.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, nested_lit
from perkmill.llm.documents import wrap_documents, document_key, or_empty
from perkmill.operators.components import connected_components
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import top_per_group
from perkmill.session import temporary_settings
from perkmill.sources.scratch import materialize, materialize_and_measure

BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 4

# Maximum number of fingerprints in a signature bucket that is compared pairwise.
BUCKET_CAPACITY = 32

# At 64 signatures per fingerprint, a task sorts about half a million rows for any corpus size.
_FINGERPRINTS_PER_TASK = 8_000

# Each task contracts its edges locally, so larger partitions need fewer iterations.
_LINKS_PER_TASK = 400_000

_HASH_BATCH_SIZE = 1 << 14

# Spark's default batches hold thousands of full texts, and a task keeps several copies: the decoded
# Parquet batch, the Arrow buffers, and the rows queued on the heap until the UDF returns.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in over
    half of the XXH64 hashes of the space-joined shingles, including duplicates. Text with fewer
    than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero.
    """

    def compute_fingerprint(utf8: bytes) -> int:
        words = utf8.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        digests = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = np.zeros(BITS, np.uint32)
        for i in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(hashes[i : i + _HASH_BATCH_SIZE].view(np.uint8))
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py()) for text in texts], pa.int64()
        )

    return fingerprint_udf(or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the document's connected component.

    Null and empty texts have fingerprint zero and are linked like any others. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Empty input
    returns no rows, and other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, with all columns.

    Exactly one row per group is kept, even with null ids or duplicate rows.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = materialize(grouped.filter("key = first").select("key").distinct())
    # Cast the key to the exact stored type so the window and join share one shuffle of the texts.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    deduplicated = top_per_group(wrap_documents(docs, key), ["key"], ["key"], 1, "copy")
    return deduplicated.join(canonical_keys.hint("merge"), "key").select("doc.*")


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, bucket_capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Return ``src, dst`` edges between distinct ``fingerprint`` values within ``max_distance``.

    Every pair within that Hamming distance is connected, possibly indirectly in oversized buckets.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The bit distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    masks = _long_array_literal(_wildcard_masks(max_distance // 2 + 1))
    index = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) as signature")
    n_partitions = fingerprints.count() // _FINGERPRINTS_PER_TASK + 1
    # Most signatures are unique, so groupBy would fill a hash table for almost no reduction.
    # Fingerprints are already deduplicated, so duplicate texts cannot skew a window partition.
    bucket_size = F.count("*").over(Window.partitionBy("signature"))
    index = index.repartition(n_partitions, "signature").withColumn(
        "count", bucket_size
    )
    index = materialize(index.filter("count > 1"))

    is_oversized = F.col("count") > bucket_capacity
    small_buckets = (
        index.filter(~is_oversized).drop("count").repartition(n_partitions, "signature")
    )
    src, dst = (
        small_buckets.withColumnRenamed("fingerprint", name) for name in ("src", "dst")
    )
    within_distance = f"src < dst and bit_count(src ^ dst) <= {max_distance}"
    pairs = src.join(dst.hint("merge"), "signature").filter(within_distance)
    overflow = index.filter(is_oversized).select("fingerprint").distinct()
    return (
        pairs.select("src", "dst")
        .union(_midpoint_links(overflow, max_distance))
        .distinct()
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        hashed_docs = materialize(docs.select(document_key().alias("key"), fingerprint))
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )

    edges = fingerprint_links(fingerprints, max_distance)
    edges, n_edges = materialize_and_measure(edges, F.count("*"))
    components = connected_components(edges.coalesce(n_edges // _LINKS_PER_TASK + 1))
    components = components.withColumnRenamed("node", "fingerprint")
    labeled = materialize(fingerprints.join(components.hint("merge"), "fingerprint"))
    canonical_keys = labeled.groupBy("component").agg(
        F.min("least").alias("least_linked")
    )
    linked = lookup_join(labeled, canonical_keys.hint("merge"), ["component"])
    linked = linked.select("fingerprint", "least_linked")
    groups = fingerprints.join(linked.hint("merge"), "fingerprint", "left")
    groups = groups.selectExpr("fingerprint", "nvl(least_linked, least).key as first")
    return lookup_join(hashed_docs, groups.hint("merge"), ["fingerprint"], "inner")


def _wildcard_masks(n_segments: int) -> list[int]:
    """Return one mask per bit, selecting the other bits in its segment."""
    boundaries = [BITS * i // n_segments for i in range(n_segments + 1)]
    return [
        (1 << stop) - (1 << start) - (1 << bit)
        for start, stop in itertools.pairwise(boundaries)
        for bit in range(start, stop)
    ]


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connectivity as all matching pairs, without enumerating the pairs.

    Two matching fingerprints have a midpoint within half of ``max_distance`` of each, rounded down
    for one and up for the other. Every fingerprint within the larger radius of a midpoint matches
    the minimum fingerprint within the smaller radius.
    """

    def expand_neighbors(radius: int) -> DataFrame:
        bit_sets = (
            c for n in range(radius + 1) for c in itertools.combinations(range(BITS), n)
        )
        flip_masks = _long_array_literal(
            [sum(1 << bit for bit in bits) for bits in bit_sets]
        )
        exploded = fingerprints.withColumn("flip", F.explode(flip_masks))
        return exploded.selectExpr("fingerprint", "fingerprint ^ flip as midpoint")

    hubs = (
        expand_neighbors(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("src"))
    )
    edges = expand_neighbors(max_distance - max_distance // 2).join(
        hubs.hint("merge"), "midpoint"
    )
    return edges.selectExpr("src", "fingerprint as dst").filter("src != dst")


def _long_array_literal(unsigned: list[int]) -> Column:
    return nested_lit(
        np.array(unsigned, np.uint64).view(np.int64).tolist(), "array<bigint>"
    )

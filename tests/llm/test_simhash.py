from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from perkmill.llm import simhash
from perkmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import get_executed_plan, values

NEAR_DUPLICATES = [
    (i, f"{generate_text(i % 4 + 20, 900)} {generate_text(i, i % 3)}")
    for i in range(24)
]
ROWS = [
    *NEAR_DUPLICATES,
    (50, "Ab c"),
    (51, "aB\n c"),
    (52, "É"),
    (53, "é"),
    (54, generate_text(4, 40)),
    *EDGE_CASE_ROWS,
]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(digest >> bit & 1 for digest in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def cluster_by_hamming_distance(
    nodes: set[int], max_distance: int
) -> dict[int, frozenset]:
    return find_connected_components(
        nodes,
        (
            p
            for p in itertools.combinations(nodes, 2)
            if hamming_distance(*p) <= max_distance
        ),
    )


def reference_components() -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in ROWS]
    components = cluster_by_hamming_distance({bits for _, bits in fingerprints}, 2)
    return [
        (
            i,
            bits,
            min(
                j
                for j, other in fingerprints
                if other in components[bits] and j is not None
            ),
        )
        for i, bits in fingerprints
    ]


@pytest.mark.parametrize(
    "limit, capacity", [(1, 32), (2, 1000), (2, 4), (2, 1), (3, 8), (4, 32)]
)
def test_fingerprint_links_match_hamming_distance_clusters(spark, limit, capacity):
    rng = random.Random(limit)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, limit + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = set(map(to_signed_int64, fingerprints))
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": list(nodes)}))
    edges = values(fingerprint_links(fingerprints_df, limit, capacity))
    assert all(hamming_distance(*edge) <= limit for edge in edges)
    assert find_connected_components(nodes, edges) == cluster_by_hamming_distance(
        nodes, limit
    )


def test_groups_match_brute_force(spark, as_on_a_cluster):
    groups_df = near_duplicate_groups(with_clashing_columns(documents(spark, ROWS)))
    assert sorted(values(groups_df), key=repr) == sorted(
        reference_components(), key=repr
    )


def test_deduplication_keeps_one_row_per_group(spark, as_on_a_cluster):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, ROWS))
    )
    expected_ids = [
        doc_id
        for doc_id, _, min_doc_id in set(reference_components())
        if doc_id == min_doc_id
    ]
    assert values(deduplicated_df, "doc_id") == sorted(expected_ids)
    assert_columns_preserved(deduplicated_df)
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2


def test_exploded_fingerprints_are_never_broadcast(spark, configure, written_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    groups_df = near_duplicate_groups(documents(spark, ROWS))
    signatures_plan, midpoints_plan = (
        plan for plan in written_plans if "Generate explode" in plan
    )
    for plan in (signatures_plan, midpoints_plan, get_executed_plan(groups_df)):
        assert "Broadcast" not in plan


def test_long_texts_are_fingerprinted_in_small_batches(spark, monkeypatch):
    @F.arrow_udf("bigint")
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    monkeypatch.setattr(simhash, "simhash", lambda text, _: get_batch_size(text))
    docs_df = spark.range(200, numPartitions=1)
    docs_df = docs_df.selectExpr(
        "id as doc_id", "rpad(string(id), 100000, ' word') as text"
    )
    batch_sizes = values(near_duplicate_groups(docs_df), "fingerprint")
    assert len(batch_sizes) == 200 and max(batch_sizes) <= 50


@pytest.mark.parametrize("n_fingerprints, n_tasks", [(10_000, 2), (20_000, 3)])
def test_partition_count_scales_with_fingerprint_count(
    spark, written_plans, n_fingerprints, n_tasks
):
    fingerprints_df = spark.range(n_fingerprints).selectExpr(
        "xxhash64(id div 2) ^ id % 2 as fingerprint"
    )
    edges_df = fingerprint_links(fingerprints_df, 2)
    for plan in (*written_plans, get_executed_plan(edges_df)):
        assert set(re.findall(r"hashpartitioning\(signature#\w+, (\d+)\)", plan)) == {
            str(n_tasks)
        }
    assert edges_df.count() == n_fingerprints // 2


def test_grouping_leaves_session_config_unchanged(spark, configure):
    configure({"spark.sql.parquet.columnarReaderBatchSize": "2000"})
    original_conf = spark.conf.getAll
    near_duplicate_groups(documents(spark, []))
    assert spark.conf.getAll == original_conf


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

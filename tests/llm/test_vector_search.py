from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from perkmill.llm import vector_search
from perkmill.llm.vector_search import top_k_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support import values


def table(spark, rows: list[tuple], kind: pa.DataType = pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(kind)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def make_random_vectors(n: int, dim: int) -> list[tuple]:
    return list(
        enumerate(np.random.default_rng(n).integers(-99, 99, (n, dim)).tolist())
    )


@pytest.mark.parametrize("n_cells", [4, 64, 256])
def test_ties_duplicates_and_ragged_vectors_match_brute_force(spark, n_cells):
    rows = make_random_vectors(400, 8) + [(i, [90] * 8) for i in range(400, 600)]
    edge_cases = [(-1, [0] * 8), (-2, []), (-3, [500]), (-4, [1] * 11)]
    queries = [*rows[::40], *edge_cases]
    result_df = top_k_inner_products(
        table(spark, queries),
        table(spark, rows + edge_cases),
        n_cells=n_cells,
        block_numbers=150,
    )
    assert values(result_df) == brute_force_top_k(queries, rows + edge_cases, 5)


def test_ignores_invalid_rows_and_returns_all_neighbors_when_fewer_than_k(spark):
    valid_rows = [(1, [0.5, -1.25]), (2, [2.0, 0.125]), (3, [-1.0, 4.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows + valid_rows, pa.float32())
    assert values(top_k_inner_products(vectors_df, vectors_df)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [3 * 10**9, i % 7]) for i in range(30)] + [(30, [-5, 3 * 10**9])]
    result_df = top_k_inner_products(
        table(spark, rows[::10]), table(spark, rows), n_cells=4
    )
    assert values(result_df) == brute_force_top_k(rows[::10], rows, 5)


def test_scan_prunes_most_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_refine", lambda candidates, *_: candidates)
    rows = make_random_vectors(3000, 16)
    candidates = values(
        top_k_inner_products(table(spark, rows[:10]), table(spark, rows))
    )
    assert 50 <= len(candidates) < 0.02 * 10 * len(rows)
    # If pruned independently, each of the 300 blocks would emit at least five candidates per query.
    blockwise_df = top_k_inner_products(
        table(spark, rows[:10]), table(spark, rows), block_numbers=160
    )
    assert blockwise_df.count() < 0.3 * 300 * 5 * 10
    assert all(
        lower <= np.dot(rows[q][1], rows[v][1]) <= upper
        for q, v, lower, upper in candidates
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = table(spark, make_random_vectors(3, 2))
    empty_df = table(spark, [])
    assert values(top_k_inner_products(vectors_df, empty_df)) == []
    assert values(top_k_inner_products(empty_df, vectors_df)) == []

"""Exact top-k inner-product search with a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is split into roughly equal-frequency cells, and each vector is quantized to one
byte per dimension. A search has two phases:

1. Filter: query blocks scan blocks of quantized vectors. The cell bounds give lower and upper
   bounds on every score, and only vectors that could reach a query's k-th highest lower bound are
   kept. Each round scans more blocks, so thresholds from the few early blocks prune the rest.
2. Refine: exact vectors are joined in growing chunks, highest upper bound first. Exact scores raise
   the pruning threshold, and the search ends when no unscored vector can reach it.

A high score corresponds to a small distance, so descending upper bounds on the score correspond to
ascending lower bounds on the distance. Neither queries nor vectors are broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import top_per_group
from perkmill.sources.dataset import collect_setting_rows
from perkmill.sources.scratch import materialize, materialize_and_measure

# Approximate number of elements in a block, and in each matrix of score bounds.
ELEMENTS_PER_BLOCK = 1 << 20

# Per-round multiplier for the number of blocks scanned and the refinement chunk size.
_GROWTH_FACTOR = 8

# Spark applies a per-group limit before the shuffle only up to this size. Beyond it, all remaining
# candidates are scored at once.
_MAX_CHUNK_SIZE = 1000


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has only finite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    n_cells: int = 256,
    block_numbers: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` highest-scoring vectors per query.

    Both tables have ``vec_id`` and a numeric array ``embedding``; other columns are ignored. With
    ``exclude_self``, a query never matches the vector with the same id. Scores are 64-bit integers
    if both arrays hold integers (overflow fails the job), else doubles. Ties go to the smaller id.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Shorter vectors are treated as zero-padded. If
    either table is empty, so is the result.
    """
    if k < 1 or not 4 <= n_cells <= 256:
        raise ValueError("Need k >= 1 and from 4 to 256 cells")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    sql_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, n_queries = materialize_and_measure(
        _prepare_vectors(queries, sql_type), F.count("*")
    )
    # Identical vectors tie, so keep only the k smallest ids, plus one in case of a self-match.
    eligible = top_per_group(
        _prepare_vectors(vectors, sql_type), ["embedding"], ["vec_id"], k + 1, "copy"
    )
    vectors, n_vectors = materialize_and_measure(eligible.drop("copy"), F.count("*"))

    cell_bounds = _compute_cell_bounds(vectors, n_cells, sql_type)
    quantize = _make_quantizer(cell_bounds[0])
    quantized = materialize(vectors.mapInArrow(quantize, "vec_id bigint, cells binary"))

    rows_per_block = max(1, block_numbers // len(cell_bounds[0]))
    n_query_blocks, n_vector_blocks = (
        n // rows_per_block + 1 for n in (n_queries, n_vectors)
    )
    scan = _make_scanner(cell_bounds, k, exclude_self, sql_type)
    candidate_schema = (
        f"query_id bigint, vec_id bigint, lower {sql_type}, upper {sql_type}"
    )
    candidates = (
        queries.sparkSession.range(0).select().to(StructType.fromDDL(candidate_schema))
    )
    queries_by_block = queries.withColumn("query_block", _block_id(n_query_blocks))
    quantized = quantized.withColumn("vector_block", _block_id(n_vector_blocks))
    block_range = range(1)
    while block_range:
        thresholds = _pruning_thresholds(candidates, k).selectExpr(
            "query_id as vec_id", "double(bar) as bar"
        )
        query_groups = _replicate_to_blocks(
            queries_by_block.join(thresholds, "vec_id", "left"),
            "vector_block",
            block_range,
        )
        to_scan = quantized.filter(
            F.col("vector_block").between(block_range[0], block_range[-1])
        )
        block_pairs = query_groups.cogroup(
            _replicate_to_blocks(to_scan, "query_block", range(n_query_blocks))
        )
        candidates = materialize(
            candidates.union(block_pairs.applyInArrow(scan, candidate_schema))
        )
        block_range = range(
            block_range.stop, min(_GROWTH_FACTOR * block_range.stop, n_vector_blocks)
        )
    return _refine(candidates, queries, vectors, k, sql_type)


def _prepare_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{sql_type}>")
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _compute_cell_bounds(
    vectors: DataFrame, n_cells: int, sql_type: str
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each dimension's lower and upper cell bounds from quantiles of all vectors."""
    quantiles = [i / (n_cells - 2) for i in range(1, n_cells - 2)]
    values = vectors.select(F.posexplode("embedding").alias("dimension", "x"))
    splits_expr = F.concat(
        F.array(F.min("x"), F.max("x")), F.percentile_approx("x", quantiles, 1000)
    )
    rows = sorted(
        collect_setting_rows(
            values.groupBy("dimension").agg(splits_expr.alias("marks"))
        )
    )

    low = np.zeros((max(len(rows), 1), n_cells))
    for row in rows:
        # Always split at zero, since short vectors are zero-padded. The maximum gets its own cell.
        splits = np.unique(np.array([0, *row.marks], float))
        low[row.dimension] = np.pad(splits, (0, n_cells - len(splits)), "edge")
    next_low = np.hstack([low[:, 1:], low[:, -1:]])
    return low, np.maximum(low, next_low - 1 if sql_type == "bigint" else next_low)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``n_dims``."""
    resized = pc.list_slice(vectors, 0, n_dims, return_fixed_size_list=True)
    return (
        pc.list_flatten(resized)
        .fill_null(0)
        .to_numpy()
        .astype(float)
        .reshape(-1, n_dims)
    )


def _make_quantizer(low: np.ndarray):
    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _to_matrix(batch["embedding"], len(low)).T
            cell_ids = [
                np.searchsorted(splits, x, "right") - 1
                for splits, x in zip(low, columns)
            ]
            cells = [row.tobytes() for row in np.array(cell_ids, np.uint8).T]
            yield pa.record_batch({"vec_id": batch["vec_id"], "cells": cells})

    return quantize


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")


def _replicate_to_blocks(
    df: DataFrame, block_column: str, blocks: range
) -> GroupedData:
    """Replicate each row to the given blocks of the other side, and group by block pair."""
    keys = ["query_block", "vector_block"]
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_ids = F.sequence(F.lit(blocks[0]), F.lit(blocks[-1]))
    return (
        df.withColumn(block_column, F.explode(block_ids))
        .repartition(n_partitions, *keys)
        .groupBy(keys)
    )


def _top_k_by_lower_bound(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], [F.desc("lower"), "vec_id"], k, "rank"
    )


def _pruning_thresholds(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th highest lower bound and the id of that candidate."""
    kth_candidates = _top_k_by_lower_bound(candidates, k).filter(F.col("rank") == k)
    return kth_candidates.selectExpr("query_id", "lower as bar", "vec_id as bar_id")


def _make_scanner(
    cell_bounds: tuple[np.ndarray, np.ndarray],
    k: int,
    exclude_self: bool,
    sql_type: str,
):
    (low, high), n_dims = cell_bounds, len(cell_bounds[0])
    score_dtype = np.int64 if sql_type == "bigint" else np.float64
    max_score = np.nextafter(2.0**63, 0)
    # Widen the radii by more than the worst-case rounding error of a sum of this length.
    tolerance = (
        4 * (n_dims + 2) * np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high))
    )
    centres = (low + high) / 2
    radii = (high - low) / 2 + tolerance

    def scan(queries: pa.Table, quantized: pa.Table) -> pa.Table:
        quantized = quantized.sort_by("vec_id")
        vec_ids = quantized["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["bar"].fill_null(-np.inf).to_numpy()
        cells = np.frombuffer(b"".join(quantized["cells"].to_pylist()), np.uint8)
        centre, radius = (
            t[np.arange(n_dims), cells.reshape(-1, n_dims)].T for t in (centres, radii)
        )

        results = [
            (
                vec_ids[:0],
                vec_ids[:0],
                np.zeros(0, score_dtype),
                np.zeros(0, score_dtype),
            )
        ]
        step = max(1, ELEMENTS_PER_BLOCK // max(len(vec_ids), 1))
        for i in range(0, len(queries) if len(vec_ids) else 0, step):
            query_matrix = _to_matrix(queries["embedding"][i : i + step], n_dims)
            estimate = query_matrix @ centre
            margin = np.abs(query_matrix) @ radius
            lower, upper = estimate - margin, estimate + margin
            if sql_type == "bigint":
                lower, upper = np.clip(
                    [np.ceil(lower), np.floor(upper)], -max_score, max_score
                )
            is_eligible = (query_ids[i : i + step, None] != vec_ids) | (
                not exclude_self
            )
            is_candidate = _top_k_candidate_mask(
                np.where(is_eligible, lower, -np.inf), upper, k
            )
            row, column = np.nonzero(
                is_candidate & is_eligible & (upper >= thresholds[i : i + step, None])
            )
            bounds = (
                bound[row, column].astype(score_dtype) for bound in (lower, upper)
            )
            results.append((query_ids[i + row], vec_ids[column], *bounds))
        columns = [np.concatenate(parts) for parts in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "lower", "upper"])

    return scan


def _top_k_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Flag the columns that could be in each row's top ``k``. Ties go to the earlier column."""
    if lower.shape[1] <= k:
        return np.ones(lower.shape, bool)
    threshold = np.partition(lower, -k, axis=1)[:, [-k]]
    remaining_slots = k - (lower > threshold).sum(axis=1, keepdims=True)
    is_tied = lower == threshold
    earlier_ties = np.cumsum(is_tied, axis=1, dtype=np.int32) - is_tied
    return (upper > threshold) | (
        (upper == threshold) & (earlier_ties < remaining_slots)
    )


def _refine(
    candidates: DataFrame, queries: DataFrame, vectors: DataFrame, k: int, sql_type: str
) -> DataFrame:
    """Compute exact scores, highest upper bound first, until each candidate is scored or pruned."""
    join_keys = ["query_id", "vec_id"]
    products = F.zip_with("query", "embedding", lambda a, b: F.zeroifnull(a * b))
    score = F.aggregate(products, F.lit(0).cast(sql_type), lambda acc, x: acc + x)
    candidates = candidates.withColumn("is_read", F.lit(False))
    chunk_size = 2 * k
    while True:
        remaining = lookup_join(
            candidates, _pruning_thresholds(candidates, k), ["query_id"]
        ).filter("bar is null or upper > bar or (upper = bar and vec_id <= bar_id)")
        remaining, n_unscored = materialize_and_measure(
            remaining.select(candidates.columns), F.count_if(~F.col("is_read"))
        )
        if not n_unscored:
            return _top_k_by_lower_bound(remaining, k).selectExpr(
                "query_id", "rank", "vec_id", "lower as score"
            )

        to_score = remaining.filter("not is_read")
        if chunk_size <= _MAX_CHUNK_SIZE:
            to_score = top_per_group(
                to_score, ["query_id"], [F.desc("upper"), "vec_id"], chunk_size, "n"
            )
        joined = lookup_join(to_score.select(join_keys), vectors, ["vec_id"], "inner")
        joined = lookup_join(
            joined, queries.toDF("query_id", "query"), ["query_id"], "inner"
        )
        scores = joined.select(*join_keys, score.alias("score"))
        candidates = remaining.join(scores, join_keys, "left").selectExpr(
            *join_keys,
            "nvl(score, lower) as lower",
            "nvl(score, upper) as upper",
            "is_read or score is not null as is_read",
        )
        candidates = materialize(candidates)
        chunk_size = _GROWTH_FACTOR * chunk_size

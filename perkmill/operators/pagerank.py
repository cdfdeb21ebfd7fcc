"""PageRank implemented with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.operators.rows import union_by_name
from perkmill.sources.scratch import materialize

# Propagation steps per job. Each job shuffles the edges once and then truncates the lineage.
STEPS_PER_JOB = 4


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add ``in_degree``, ``out_degree`` and ``rank`` to ``nodes``, which must be unique on ``node``.

    ``edges`` holds distinct ``src, dst`` pairs. In-degree is unbounded because contributions are
    summed before the shuffle, but each node's adjacency list must fit in a single row.

    In each iteration, every node receives the same mass from teleportation and dangling nodes. The
    final rank is therefore a weighted sum of the mass after 0, 1, 2, ... propagation steps,
    starting from one unit per node. No global aggregation is needed between steps; the weights are
    derived from the per-step totals afterwards.
    """
    adjacency = materialize(
        edges.groupBy(F.col("src").alias("node")).agg(
            F.collect_list("dst").alias("targets")
        )
    )
    mass = _propagate_mass(
        nodes.selectExpr("node", "1D as amount", "0 as step"), adjacency, iterations
    )
    step_totals = dict(mass.groupBy("step").sum("amount").collect())
    weights = nested_lit(
        _step_weights(step_totals, iterations, damping), "array<double>"
    )
    contributions = union_by_name(
        mass.select("node", (F.col("amount") * F.get(weights, "step")).alias("rank")),
        adjacency.selectExpr("explode(targets) as node", "1 as in_degree"),
        adjacency.selectExpr("node", "size(targets) as out_degree"),
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("in_degree", "out_degree", "rank")
    )
    return nodes.join(contributions.groupBy("node").agg(*sums), "node")


def _propagate_mass(
    initial_mass: DataFrame, adjacency: DataFrame, n_steps: int
) -> DataFrame:
    """Return the ``amount`` per ``node`` and ``step``. Mass at dangling nodes is not propagated."""
    results = [initial_mass]
    pending = []
    current = initial_mass
    for step in range(1, n_steps + 1):
        current = (
            adjacency.join(current, "node")
            .selectExpr("explode(targets) as node", "amount / size(targets) as share")
            .groupBy("node")
            .agg(F.expr("sum(share) as amount"), F.expr(f"{step} as step"))
        )
        pending.append(current)
        if len(pending) == STEPS_PER_JOB or step == n_steps:
            results.append(materialize(union_by_name(*pending)))
            pending = []
            current = results[-1].filter(f"step = {step}")
    return union_by_name(*results)


def _step_weights(
    step_totals: dict[int, float], iterations: int, damping: float
) -> list[float]:
    """Compute step weights by repeatedly damping them and adding enough mass for ranks to sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        damped = [damping * weight for weight in weights]
        retained = sum(
            weight * step_totals.get(step, 0)
            for step, weight in enumerate(damped, start=1)
        )
        weights = [(1 - retained) / step_totals.get(0, 1), *damped]
    return weights

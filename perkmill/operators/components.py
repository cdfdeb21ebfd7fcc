"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): each
iteration relabels every node to the nearby node with the lowest random priority, which shrinks the
graph by a constant factor on average, regardless of its diameter. Here "nearby" means reachable
through the edges in one partition, so far fewer iterations are needed. No step collects a node's
adjacency list.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators.joins import lookup_join
from perkmill.sources.scratch import materialize, materialize_and_measure

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_IN_MEMORY = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected ``src, dst`` edges.

    Each component is labeled with the id of one of its nodes.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    forest_schema = f"node {node_type}, root {node_type}, priority bigint"
    mappings = []
    for step in itertools.count():
        forest = materialize(
            edges.select("src", "dst").mapInPandas(
                _make_root_finder(step), forest_schema
            )
        )
        labels = forest.groupBy("node").agg(
            F.min(F.struct("priority", "root"))["root"].alias("component"),
            (F.min("root") != F.max("root")).alias("is_contested"),
        )
        labels, n_conflicts = materialize_and_measure(
            labels, F.count_if("is_contested")
        )
        mapping = labels.drop("is_contested")
        mappings.append(mapping)
        if not n_conflicts:
            break
        edges = forest.selectExpr("node as src", "root as dst")
        edges = _relabel_nodes(_relabel_nodes(edges, "src", mapping), "dst", mapping)
        edges = edges.where("src != dst").distinct()

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "component", components)
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    # Mappings are small on disk, but broadcasting would build a hash table of each on a single heap.
    joined = lookup_join(df, mapping.toDF(column, "_new").hint("merge"), [column])
    return joined.withColumn(column, F.coalesce("_new", column)).select(df.columns)


def _make_root_finder(
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a function that maps each node to the lowest-priority node in its local component.

    The closure is serialized by value, so executors do not need this package installed.
    """

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(itertools.islice(batches, BATCHES_IN_MEMORY)):
            edges = pd.concat(buffered)
            endpoints, nodes = pd.factorize(
                np.concatenate([edges["src"], edges["dst"]])
            )
            salted_hashes = pd.util.hash_array(nodes) + np.uint64(seed)
            priority = pd.util.hash_array(salted_hashes).view(np.int64)
            priority_order = np.argsort(priority, kind="stable")
            src, dst = np.argsort(priority_order)[endpoints].reshape(2, -1)

            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                low, high = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
            nodes = nodes[priority_order]
            priority = priority[priority_order]
            yield pd.DataFrame(
                {"node": nodes, "root": nodes[root], "priority": priority[root]}
            )

    return find_roots

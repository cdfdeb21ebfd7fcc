"""Test distributed operators against brute-force results on skewed or spatially dense inputs."""

from __future__ import annotations

import math
import random
from itertools import accumulate, pairwise

import pytest

from perkmill.operators import inference
from perkmill.operators.components import connected_components
from perkmill.operators.mentions import find_mentions
from perkmill.operators.ordered import OrderedFrame, as_of_join, ordered_batches
from perkmill.operators.pagerank import page_rank
from perkmill.operators.similarity import find_similar_sets
from perkmill.operators.spatial import cluster_dbscan, find_nearest_neighbors
from perkmill.settings import RetryPolicy
from tests.support import get_executed_plan, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng():
    return random.Random(11)


def reference_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_lag_and_running_total_span_slices_of_hot_key(spark, rng):
    rows = [
        (rng.choice([None, "a", "hot", "hot", "hot"]), n, rng.randrange(9))
        for n in range(600)
    ]
    ordered = OrderedFrame.by(
        spark.createDataFrame(rows, "key string, at int, v int"), ["key"], ["at"]
    )
    assert ordered.sliced.filter("key = 'hot'").select("_slice").distinct().count() > 3

    expected = []
    for key in (None, "a", "hot"):
        times, amounts = zip(*[(at, v) for k, at, v in rows if k == key])
        expected += zip(times, (None, *amounts), accumulate(amounts))
    result_df = (
        ordered.with_previous("before", "v").with_running_total("total", "v").rows
    )
    assert values(result_df, "at", "before", "total") == sorted(expected)


def test_as_of_join(spark, rng):
    probes = [(n, rng.choice("aaab?"), rng.randrange(100)) for n in range(400)]
    versions = [(rng.choice("ab!"), rng.choice([10, 11, 50]), n) for n in range(12)] * 2
    joined_df = as_of_join(
        spark.createDataFrame(probes, "probe int, key string, at int"),
        spark.createDataFrame(versions, "key string, at int, version_id int"),
        "key",
        "at",
        "version_id",
    )
    assert values(joined_df, "probe", "version.version_id") == [
        (
            probe,
            max((v for v in versions if v[0] == key and v[1] <= at), default=[None])[
                -1
            ],
        )
        for probe, key, at in probes
    ]


@pytest.mark.parametrize(("copies", "size"), [(0, 50), (777, 50), (25_000, 2)])
def test_ordered_batches(spark, rng, copies, size):
    ids = sorted([rng.randrange(1 << 40) for _ in range(101)] + [1 << 39] * copies)
    batches = [ids[start : start + size] for start in range(0, len(ids), size)]
    result_df = ordered_batches(spark.createDataFrame(zip(ids), "id long"), "id", size)
    assert values(result_df) == [
        (batch_no, b[0], b[-1], len(b)) for batch_no, b in enumerate(batches, start=1)
    ]


def test_connected_components_on_chain_star_and_random_edges(spark, rng):
    nodes = [f"n{n}" for n in rng.sample(range(900), 900)]
    edges = [*pairwise(nodes[:400]), *((nodes[400], other) for other in nodes[400:700])]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(80)]
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    actual = dict(values(connected_components(edges_df)))

    expected = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_cross_partition_components_are_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    chain_df = spark.range(40, numPartitions=4).selectExpr("id as src", "id + 1 as dst")
    components_df = connected_components(chain_df)
    plan = get_executed_plan(components_df)
    assert "Join" in plan and "Broadcast" not in plan
    assert values(components_df, "node") == list(range(41))
    assert len(set(values(components_df, "component"))) == 1


def test_page_rank_matches_power_iteration(spark, rng):
    n_nodes = 40
    edges = {(rng.randrange(30), rng.choice([0, rng.randrange(35)])) for _ in range(90)}
    ranks = [1 / n_nodes] * n_nodes
    for _ in range(6):
        contributions = [0.0] * n_nodes
        for node, rank in enumerate(ranks):
            targets = [dst for src, dst in edges if src == node] or range(n_nodes)
            for target in targets:
                contributions[target] += rank / len(targets)
        ranks = [0.15 / n_nodes + 0.85 * contribution for contribution in contributions]

    edges_df = spark.createDataFrame(list(edges), "src long, dst long")
    actual = values(
        page_rank(spark.range(n_nodes).toDF("node"), edges_df, 6, 0.85), "node", "rank"
    )
    assert [rank for _, rank in actual] == pytest.approx(ranks, rel=1e-12)


def haversine_metres(a: tuple, b: tuple) -> float:
    lat_term = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    lng_term = math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lng_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


@pytest.fixture
def positions(rng) -> dict[str, tuple]:
    def sample_points(lat: float, lng: float, stddev: float, count: int) -> list[tuple]:
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(count)]

    points = [
        *sample_points(25, 121.5, 0.00008, 150),
        *sample_points(25, 121.5, 0.001, 150),
        *sample_points(25, 121.5, 0.01, 200),
        *[(25.002, 121.5)] * 60,
        *[
            (lat, (lng + 180) % 360 - 180)
            for lat, lng in sample_points(0, 180, 0.001, 20)
        ],
        *[(rng.uniform(89.998, 90), rng.uniform(-180, 180)) for _ in range(20)],
    ]
    rng.shuffle(points)
    return {f"p{n}": point for n, point in enumerate(points)}


def make_points_df(spark, positions: dict):
    rows = [(point_id, *point) for point_id, point in positions.items()]
    return spark.createDataFrame(rows, "id string, lat double, lng double")


def test_nearest_neighbors(spark, positions):
    expected = []
    for point_id, point in sorted(positions.items()):
        neighbors = sorted(
            (haversine_metres(point, p), other_id)
            for other_id, p in positions.items()
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, pytest.approx(distance))
            for rank, (distance, other_id) in enumerate(neighbors[:3], start=1)
            if distance <= 300
        ]
    assert (
        values(find_nearest_neighbors(make_points_df(spark, positions), 3, 300))
        == expected
    )


def test_dbscan_matches_brute_force(spark, positions):
    points = positions.items()
    neighbors = {
        a: [b for b, point_b in points if haversine_metres(point_a, point_b) <= 200]
        for a, point_a in points
    }
    core_ids = {point_id for point_id in neighbors if len(neighbors[point_id]) >= 5}
    labels = reference_component_labels(
        core_ids, [(a, b) for a in core_ids for b in neighbors[a] if b in core_ids]
    )
    expected = []
    for point_id in sorted(positions):
        cluster_id = min(
            (
                labels[other_id]
                for other_id in neighbors[point_id]
                if other_id in core_ids
            ),
            default=None,
        )
        role = "core" if point_id in core_ids else "border" if cluster_id else "noise"
        expected.append((point_id, len(neighbors[point_id]), role, cluster_id))
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert values(cluster_dbscan(make_points_df(spark, positions), 200, 5)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_finds_every_pair(spark, rng, threshold):
    def random_tokens() -> set:
        size = rng.choice([0, 1, 2, 3, 4, 6, 15, 31, 33, 70])
        return set(rng.sample(range(size * 3 // 2 + 2), size))

    token_sets = [(n % 2 == 0, n, random_tokens()) for n in range(240)]
    expected = [
        (a, b, len(left & right) / len(left | right))
        for _, a, left in token_sets[::2]
        for _, b, right in token_sets[1::2]
        if left and len(left & right) / len(left | right) >= threshold
    ]
    rows = [(is_left, key, list(tokens)) for is_left, key, tokens in token_sets]
    df = spark.createDataFrame(rows, "is_left boolean, key int, tokens array<int>")
    assert values(find_similar_sets(df, threshold)) == expected


def test_find_mentions(spark, rng, as_on_a_cluster):
    def random_word(max_length: int) -> str:
        return "".join(rng.choices("aa鍋🎂", k=rng.randint(1, max_length)))

    texts = list(enumerate([None, "", *(random_word(80) for _ in range(40))]))
    phrases = sorted({random_word(8) for _ in range(60)})
    mentions_df = find_mentions(
        spark.createDataFrame(texts, "doc long, text string"),
        spark.createDataFrame(zip(phrases), "phrase string"),
    )
    assert values(mentions_df) == [
        (doc, phrase, text.count(phrase), text.find(phrase) + 1)
        for doc, text in texts
        for phrase in phrases
        if text and phrase in text
    ]


def test_inference_retries_transient_errors_and_isolates_permanent_errors(spark):
    def make_predictor():
        calls = []

        def predict(prompt: str) -> str:
            calls.append(prompt)
            if prompt == "refused":
                raise ValueError("400 refused")
            if prompt == "always busy" or (
                prompt == "busy" and calls.count(prompt) < 3
            ):
                raise ConnectionError("503 busy")
            return prompt.upper()

        return predict

    rows = enumerate(["fine", "busy", "refused", "always busy"], start=2**60)
    prompts_df = spark.createDataFrame(rows, "id long, prompt string")
    retry_policy = RetryPolicy(first_wait_seconds=0, max_attempts=4)
    assert values(
        inference.batch_infer(prompts_df, make_predictor, retry_policy, concurrency=2)
    ) == [
        (2**60, "FINE", None, 1),
        (2**60 + 1, "BUSY", None, 3),
        (2**60 + 2, None, "400 refused", 1),
        (2**60 + 3, None, "503 busy", 4),
    ]


def test_inference_exponential_backoff_is_capped_at_one_minute(spark):
    def make_predictor():
        import time

        delays, real_sleep = [], time.sleep
        time.sleep = delays.append

        def predict(_: str) -> str:
            if len(delays) < 7:
                raise RuntimeError("Resource exhausted")
            time.sleep = real_sleep
            return " ".join(f"{delay:g}" for delay in delays)

        return predict

    prompts_df = spark.range(1, numPartitions=1).selectExpr("id", "'x' as prompt")
    responses_df = inference.batch_infer(prompts_df, make_predictor)
    assert values(responses_df, "response") == ["2 4 8 16 32 60 60"]

"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perkmill.operators.joins import lookup_join
from perkmill.plans.enrichment import incremental_scan
from perkmill.plans.ranking import get_current_pages
from perkmill.queries.registry import discover_queries
from perkmill.sources.dataset import Dataset
from tests.support import data_folder, get_executed_plan


def get_query_plan(spark, name: str) -> str:
    return get_executed_plan(discover_queries()[name](spark, data_folder("sf0.001")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, as_on_a_cluster, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as payload"
    )
    lookup_df = spark.range(90_000).groupBy((F.col("id") % 80_000).alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


@pytest.mark.parametrize(
    "name",
    [
        "article_leaderboard",
        "rank_funnel",
        "search_retry_list",
        "deal_facet_counts",
        "label_agreement",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, as_on_a_cluster, name
):
    plan = get_query_plan(spark, name)
    for operator in ("Cartesian", "Broadcast", "Python", "Pandas", "SinglePartition"):
        assert operator not in plan


def test_partial_aggregations_and_group_limits_run_before_shuffle(
    spark, as_on_a_cluster
):
    plan = get_query_plan(spark, "article_leaderboard")
    for fragment in (
        "partial_min_by",
        "partial_max_by",
        "row_number(), 40, Partial",
        "10, Partial",
    ):
        assert fragment in plan


@pytest.mark.parametrize(
    "name", ["search_hits", "place_candidates", "article_rules", "label_changes"]
)
def test_json_is_parsed_once(spark, name):
    assert get_query_plan(spark, name).count("from_json(") == 1


@pytest.mark.parametrize("name", ["rank_funnel", "search_template_yield"])
def test_report_branches_share_one_log_scan(spark, as_on_a_cluster, name):
    assert get_query_plan(spark, name).count("from_json(") == 1


def test_id_watermark_filter_is_pushed_down(spark):
    pending_df = incremental_scan(Dataset(spark, data_folder("sf0.001")).deals, 500)
    assert "GreaterThan(id,500)" in get_executed_plan(pending_df)


def test_service_call_report_prunes_body_columns(spark):
    plan = get_query_plan(spark, "service_call_report")
    assert "body" not in plan and "html" not in plan


def test_ranking_extracts_title_once_before_shuffle(spark):
    plan = get_executed_plan(
        get_current_pages(Dataset(spark, data_folder("sf0.001")).page_fetches)
    )
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert (before_shuffle.count("</title"), after_shuffle.count("</title")) == (1, 0)
    assert "CASE WHEN Contains(title" in before_shuffle


def test_lookup_join_warns_when_skew_join_is_disabled(spark, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    with pytest.warns(UserWarning, match="skewJoin.enabled=true"):
        lookup_join(spark.range(1), spark.range(1), ["id"])

"""Reports based only on deal data: offer categories, active periods and score distribution."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.functions.temporal import utc_month, parse_date
from perkmill.functions.terms import best_label, term_matches
from perkmill.functions.text import normalize_text
from perkmill.operators.rows import deduplicate_by_id

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def offer_categories(
    deals: DataFrame, examples: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return the categories whose example phrases match each deal, and the most-matched one."""
    matched = deduplicate_by_id(
        deals, "id", term_matches(["rule_text"], examples).alias("matches")
    )
    return matched.select(
        "id",
        F.col("matches.label").alias("offer_keys"),
        best_label("matches").alias("main_key"),
    )


def count_active_by_month(deals: DataFrame) -> DataFrame:
    """Count active deals per city and month, up to the latest load month.

    A deal without a parseable expiry date stays active. Deals are pre-aggregated by city, load
    month and expiry month before each range is exploded into months.
    """
    month_ranges = (
        deduplicate_by_id(
            deals,
            "id",
            normalize_text("city_name").alias("city"),
            utc_month("loaded_at").alias("loaded"),
            F.trunc(parse_date("expire_date"), "month").alias("expires"),
        )
        .groupBy("city", "loaded", "expires")
        .count()
    )
    latest_month = deals.agg(utc_month(F.max("loaded_at"))).scalar()
    conditions = {
        "n_dated": "expires is not null",
        "n_open_ended": "expires is null",
        "n_expiring": "expires = month_start",
    }
    return (
        month_ranges.filter("expires is null or expires >= loaded")
        .withColumn("until", F.least("expires", latest_month))
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, loaded)))) as months_in"
        )
        .withColumn("month_start", F.add_months("loaded", "months_in"))
        .groupBy("city", "month_start")
        .agg(
            *(
                F.expr(f"sum(if({cond}, count, 0)) as {name}")
                for name, cond in conditions.items()
            )
        )
    )


def estimate_score_quantiles(
    deals: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate deal score percentiles per city from quantile summaries merged across tasks."""
    scored_deals = deals.filter("final_score is not null")
    probabilities = [percentile / 100 for percentile in percentiles]
    by_percentile = F.map_from_arrays(
        nested_lit(list(percentiles), "array<int>"), "scores"
    )
    return (
        deduplicate_by_id(scored_deals, "id", "city_name", "final_score")
        .groupBy(normalize_text("city_name").alias("city"))
        .agg(
            F.count("*").alias("n_deals"),
            F.percentile_approx("final_score", probabilities, QUANTILE_ACCURACY).alias(
                "scores"
            ),
        )
        .select("*", F.explode(by_percentile).alias("percentile", "score"))
        .select("city", "percentile", "n_deals", "score")
    )

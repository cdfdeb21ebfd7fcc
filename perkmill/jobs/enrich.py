"""Jobs that incrementally load, backfill and refresh the enriched deals table.

``places`` is the output of ``enrichment.get_current_places``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import union_by_name
from perkmill.plans import enrichment
from perkmill.plans.places import get_latest_observations, extract_place_observations
from perkmill.sources.scratch import materialize, materialize_and_measure
from perkmill.sources.table import Commit, Table


def add_cleaned_at(enriched: DataFrame) -> DataFrame:
    """Set ``cleaned_at`` to the processing time, which is the same for all rows in a write."""
    return enriched.withColumn("cleaned_at", F.current_timestamp())


def build_enriched_rows(deals: DataFrame, places: DataFrame) -> DataFrame:
    """Add place data and ``cleaned_at`` to deals, producing rows for the enriched table."""
    return add_cleaned_at(enrichment.enrich_places(deals, places))


def get_high_water_mark(target: Table, id_column: str = "id") -> int:
    """Return the maximum id written so far, or 0 if the table is missing or empty.

    Other read errors propagate, since falling back to 0 would reprocess every deal.
    """
    if not (last_commit := target.last()):
        return 0
    max_id = enrichment.high_water_mark(target.read_commit(last_commit), id_column)
    if last_commit.number == 1:
        return max_id
    # The last commit nearly always has the maximum id, so Parquet statistics prune all rows here.
    above_max = enrichment.incremental_scan(target.read(), max_id, id_column)
    return enrichment.high_water_mark(above_max, id_column, default=max_id)


def enrich_new_deals(
    deals: DataFrame,
    places: DataFrame,
    target: Table,
    commits: int = 1,
    run_no: int | None = None,
) -> list[Commit]:
    """Enrich and append deals above the target's high-water mark. No-op if there are none.

    Deals are committed in up to ``commits`` ascending id ranges of roughly equal size, so an
    interrupted run loses only the range in progress and is safe to restart. Duplicates of a deal
    always land in the same commit. ``run_no``, if given, is stored with each row.
    """
    pending = enrichment.incremental_scan(deals, get_high_water_mark(target))
    if pending.isEmpty():
        return []
    if run_no is not None:
        pending = pending.withColumn("run_no", F.lit(run_no))
    batches = _split_by_id_range(pending, commits)
    if len(batches) > 1:
        places = materialize(places)
    return [target.append(build_enriched_rows(batch, places)) for batch in batches]


def _split_by_id_range(deals: DataFrame, n_batches: int) -> list[DataFrame]:
    if n_batches == 1:
        return [deals]
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries, max_id = deals.agg(
        F.percentile_approx("id", quantiles), F.max("id")
    ).first()
    batches = []
    for boundary in sorted(set(boundaries) - {max_id}):
        batches.append(deals.filter(F.col("id") <= boundary))
        deals = deals.filter(F.col("id") > boundary)
    return [*batches, deals]


def backfill_deals(deals: DataFrame, places: DataFrame, target: Table) -> DataFrame:
    """Insert one row per deal missed by incremental loads, and return them with a ``reason``."""
    # Compare ids only, to avoid shuffling the wide rows of deals that are already stored.
    ids = union_by_name(
        deals.select("id"), target.read().selectExpr("id", "true as is_stored")
    )
    missing_ids = (
        ids.groupBy("id")
        .agg(F.count("is_stored").alias("n"))
        .filter("n = 0")
        .select("id")
    )
    missing_ids, n_missing = materialize_and_measure(missing_ids, F.count("*"))
    missing_deals = lookup_join(deals, missing_ids, ["id"], "left_semi").dropDuplicates(
        ["id"]
    )
    enriched = build_enriched_rows(missing_deals, places)
    inserted = (
        target.read_commit(target.append(enriched)) if n_missing else enriched.limit(0)
    )
    return inserted.withColumn(
        "reason", F.expr("if(id <= 0, 'id_not_positive', 'late')")
    )


def refresh_places(places: DataFrame, target: Table) -> DataFrame:
    """Update only the stored deals whose place has changed, and return the changes."""
    changed, n_changed = materialize_and_measure(
        enrichment.detect_place_changes(target.read(), places), F.count("*")
    )
    if n_changed:
        target.update(add_cleaned_at(changed.drop("old")))
    return enrichment.classify_place_changes(changed)


def merge_places(responses: DataFrame, directory: Table) -> None:
    """Upsert a batch of responses into the place directory. Idempotent and order-independent."""
    directory.merge(
        materialize(get_latest_observations(extract_place_observations(responses))),
        get_latest_observations,
    )

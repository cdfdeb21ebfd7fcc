"""Rank articles from stored search results and pages, writing one NDJSON folder per crawl run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.jobs.load import load_new_files
from perkmill.operators.joins import lookup_join
from perkmill.plans.ranking import rank_articles
from perkmill.schemas import LONG, RANKED_ARTICLE, build_schema
from perkmill.settings import DEFAULT_RULES, RankingRules
from perkmill.sources.dataset import Dataset
from perkmill.sources.ndjson import write_ndjson
from perkmill.sources.scratch import materialize_and_measure, scratch_scope
from perkmill.sources.warehouse import Warehouse

# Full page text repeats for every run and city, so uncompressed output is far larger than the logs.
COMPRESSION = "gzip"


def write_rankings(
    data: Dataset,
    output: str,
    rules: RankingRules = DEFAULT_RULES,
    runs: DataFrame | None = None,
    compression: str = COMPRESSION,
) -> None:
    """Write ranked articles for ``runs`` (default: all) to a new ``<output>/run_id=<id>/``."""
    responses = data.search_responses
    if runs is None:
        runs = data.crawl_runs
    else:
        # The range filter lets the scan skip older crawls. Only the selected runs' JSON is parsed.
        in_range = F.col("run_id").between(
            *runs.agg(F.min("run_id"), F.max("run_id")).first()
        )
        run_ids = runs.select("run_id")
        responses = lookup_join(
            responses.filter(in_range), run_ids, ["run_id"], "left_semi"
        )
    with scratch_scope(data.spark):
        articles = rank_articles(runs, responses, data.page_fetches, data.cities, rules)
        # Each run is in a single partition, so it is written as one file.
        write_ndjson(articles, output, ["run_id"], compression)


def read_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the articles written by ``write_rankings``, including their ``run_id``."""
    schema = build_schema(build_schema(run_id=LONG), RANKED_ARTICLE)
    return spark.read.json(folder, schema, mode="FAILFAST").select(schema.names)


def rank_and_load(
    data: Dataset,
    output: str,
    warehouse: Warehouse,
    rules: RankingRules = DEFAULT_RULES,
    ranking_no: int | None = None,
    compression: str = COMPRESSION,
) -> None:
    """Rank unprocessed crawl runs and load the output files into the article table.

    Each call writes to its own subfolder, then records its runs in ``ranked_runs`` under
    ``ranking_no``, which defaults to the next number. Only recorded subfolders are loaded, so a
    restart redoes the ranking if it was not recorded and otherwise resumes the load.
    """
    ranked_runs = warehouse.ranked_runs
    manifest = warehouse.loaded_files

    def load_subfolder(subfolder: str) -> None:
        # An empty commit marks the subfolder as fully loaded, so it is never read again.
        if not manifest.find(tag := f"ranking.{subfolder}"):
            load_new_files(output, warehouse, within=subfolder)
            manifest.append(manifest.read_commit(), tag)

    last_ranking = ranked_runs.read().orderBy(F.desc("ranking_no")).first()
    if last_ranking:
        load_subfolder(last_ranking.subfolder)

    new_runs = data.crawl_runs.join(ranked_runs.read(), "run_id", "left_anti")
    new_runs, n_new_runs = materialize_and_measure(new_runs, F.count("*"))
    if n_new_runs:
        ranking_no = max(
            ranking_no or 0, last_ranking.ranking_no + 1 if last_ranking else 1
        )
        subfolder = f"ranking-{ranking_no:06d}-{uuid.uuid4().hex[:8]}"
        write_rankings(data, f"{output}/{subfolder}", rules, new_runs, compression)
        metadata = {"ranking_no": F.lit(ranking_no), "subfolder": F.lit(subfolder)}
        ranked_runs.append(new_runs.withColumns(metadata))
        load_subfolder(subfolder)


def loaded_rankings(warehouse: Warehouse) -> DataFrame:
    """Return the articles loaded by ``rank_and_load``, with their ``run_id`` and ``ranking_no``."""
    run_id = F.regexp_extract("file_name", r"/run_id=(-?\d+)/", 1).try_cast("bigint")
    articles = warehouse.articles.read().withColumn("run_id", run_id)
    return articles.join(warehouse.ranked_runs.read().drop("subfolder"), "run_id")

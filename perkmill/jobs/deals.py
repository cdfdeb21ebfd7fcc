"""Load article files and turn them into deals enriched with place data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.jobs.enrich import enrich_new_deals, get_high_water_mark
from perkmill.jobs.load import load_new_files
from perkmill.operators.ordered import OrderedFrame
from perkmill.plans.articles import explode_rules
from perkmill.sources.table import APPEND
from perkmill.sources.warehouse import Warehouse

_WRITER = "articles"


def load_and_enrich(folder: str, places: DataFrame, warehouse: Warehouse) -> None:
    """Load new article files, extract their deals, and enrich those above the high-water mark.

    Each stage derives its backlog from stored state, so an interrupted run is safe to restart.
    """
    load_new_files(folder, warehouse)
    append_new_deals(warehouse)
    enrich_new_deals(
        warehouse.article_deals.read(), places, warehouse.enriched_article_deals
    )


def append_new_deals(warehouse: Warehouse) -> None:
    """Append one deal per offer in the articles loaded since the last call, as the next delivery.

    Ids continue from the maximum stored id. The commit tag records the last article commit
    processed.
    """
    articles = warehouse.articles
    deals = warehouse.article_deals
    last_commit = deals.last(_WRITER)
    checkpoint = int(last_commit.tag.rpartition(".")[2]) if last_commit else 0
    new_commits = [
        commit for commit in articles.commits(after=checkpoint) if commit.kind == APPEND
    ]
    if not new_commits:
        return
    columns = [
        "file_name",
        "line_no",
        "city_name",
        "title",
        "source_url",
        "final_score",
        "rules",
    ]
    offers = explode_rules(articles.read_commit(*new_commits).select(columns))
    ordered = OrderedFrame.by(offers, [], ["file_name", "line_no", "rule_no"])
    id_columns = {
        "id": F.col("id") + get_high_water_mark(deals),
        "delivery_no": F.lit(get_high_water_mark(deals, "delivery_no") + 1),
    }
    new_deals = ordered.with_running_total("id", F.lit(1)).rows.withColumns(id_columns)
    deals.append(new_deals, f"{_WRITER}.{new_commits[-1].number}")

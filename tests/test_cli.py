"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import gzip
import json
import shutil

import pytest
from pyspark import cloudpickle

from perkmill import cli
from tests import scripted_model
from tests.records import page_fetch, search_response
from tests.support import timestamp_at, data_folder, write_tables


@pytest.fixture
def run(spark, warehouse):
    def run_command(command: str, *args) -> None:
        defaults = {"data": data_folder("sf0.001"), "warehouse": warehouse.folder}
        default_args = [
            f"--{name}={defaults[name]}"
            for name in cli.COMMANDS[command][1]
            if name in defaults
        ]
        cli.main([command, *default_args, *map(str, args)], spark)

    return run_command


def test_rank_load_merge_and_export(run, tmp_path, warehouse):
    run("rank", "--output", tmp_path / "ranked", "--title-token", "2024")
    run("load", "--files", tmp_path / "ranked")
    run("merge-articles", "--files", tmp_path / "ranked")
    run("export", "--table", "latest_articles", "--output", tmp_path / "out")
    part_files = (tmp_path / "out").glob("part-*")
    exported = [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]
    assert len(exported) == warehouse.articles.read().count() > 0
    assert all("2024" in article["title"] for article in exported)


@pytest.mark.parametrize("command", ["rank", "rank-and-load"])
def test_ranked_files_are_gzipped_unless_compression_is_disabled(
    run, tmp_path, command
):
    data_dir = write_tables(
        tmp_path / "data",
        crawl_runs=[{"run_id": 1, "started_at": timestamp_at()}],
        search_responses=[search_response(0, "a")],
        page_fetches=[page_fetch("a", "2025", "壽星" * 2000)],
    )
    run(command, "--data", data_dir, "--output", tmp_path / "packed")
    (compressed,) = (
        part.read_bytes() for part in tmp_path.glob("packed/**/part-*.json.gz")
    )
    warehouse_args = (
        ["--warehouse", tmp_path / "other"] if command == "rank-and-load" else []
    )
    run(
        command,
        "--data",
        data_dir,
        "--output",
        tmp_path / "plain",
        "--compression=none",
        *warehouse_args,
    )
    (uncompressed,) = (
        part.read_bytes() for part in tmp_path.glob("plain/**/part-*.json")
    )
    assert gzip.decompress(compressed) == uncompressed and 10 * len(compressed) < len(
        uncompressed
    )


def test_deal_and_label_commands_populate_tables(run, warehouse):
    run("enrich", "--commits", 2)
    for command in ("backfill", "refresh", "label", "merge-labels", "catalog"):
        run(command)
    for command in ("merge-places", "list-restaurants", "label-by-terms"):
        run(command)
    run("compact", "--table", "enriched_deals")
    enriched_ids_df = warehouse.enriched_deals.read().select("id").distinct()
    assert (
        warehouse.catalog.read().count() == enriched_ids_df.filter("id > 0").count() > 0
    )
    for name in ("current_labels", "place_directory", "restaurants", "term_labels"):
        assert not warehouse.named(name).read().isEmpty()


def test_model_is_loaded_by_import_path(run, warehouse):
    cloudpickle.register_pickle_by_value(scripted_model)
    for command in ("label-with-model", "rewrite"):
        run(command, "--model", "tests.scripted_model:open_model")
    rewritten_df = warehouse.descriptions.read().filter("is_rewritten")
    assert warehouse.labels.read().count() == rewritten_df.count() > 0


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-enrich", "live_deals"),
        ("stream-fresh-places", "fresh_places"),
        ("stream-labels", "live_labels"),
        ("stream-rankings", "live_rankings"),
        ("stream-urls", "url_queue"),
        ("stream-errors", "error_windows"),
        ("stream-throttling", "throttle_episodes"),
    ],
)
def test_stream_commands_populate_tables(run, tmp_path, warehouse, command, table):
    for log_name in ("deals", "place_responses", "model_replies", "search_responses"):
        (tmp_path / "inbox" / log_name).mkdir(parents=True)
        shutil.copy(
            f"{data_folder('sf0.001')}/{log_name}.parquet",
            tmp_path / "inbox" / log_name,
        )
    run(command, "--inbox", tmp_path / "inbox")
    assert not warehouse.named(table).read().isEmpty()


def test_queries_are_listed_and_run_by_name(spark, run, tmp_path, capsys):
    cli.main(["queries"])
    listing = capsys.readouterr().out
    assert "label_prompts: Each restaurant" in listing and ": None" not in listing
    run("query", "--name", "label_prompts", "--output", tmp_path / "prompts")
    assert spark.read.parquet(str(tmp_path / "prompts")).columns == [
        "brand_id",
        "prompt",
    ]

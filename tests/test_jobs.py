"""Tests for batch job output, crash recovery and idempotency."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from perkmill.jobs import catalog, enrich, label, load, rank
from perkmill.jobs.deals import load_and_enrich
from perkmill.plans import ranking
from perkmill.plans.brands import DERIVED_ID_RANGE
from perkmill.plans.enrichment import get_current_places
from perkmill.schemas import RANKED_ARTICLE
from perkmill.settings import DEFAULT_VOCABULARY, LABEL_MEANINGS, RetryPolicy
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse
from tests.records import (
    TAIPEI,
    blog_url,
    deal,
    model_reply,
    page_fetch,
    place_response,
    search_response,
)
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    get_executed_plan,
    make_input_df,
    crash_after_commits,
    values,
    write_tables,
)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder)


def get_part_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.fixture
def places(spark):
    return get_current_places(
        make_input_df(spark, "place_responses", [place_response("臺北市")])
    )


@pytest.fixture
def deals(spark):
    return lambda *ids: make_input_df(
        spark, "deals", [deal(deal_id) for deal_id in ids]
    )


@pytest.mark.parametrize(
    ("current", "expected"),
    [("cef", "ce"), ("cgz", "c"), ("", "")],
    ids=["cut by the quota", "capped before the title filter", "nothing passes"],
)
def test_ranking_applies_steps_in_order(spark, current, expected):
    responses = [
        search_response(0, "axba"),
        search_response(1, "", http_status=500),
        search_response(1, "z", page_no=2),
        search_response(2, "bc"),
        search_response(4, "cdefg", city_key=None),
    ]
    fetches = [
        page_fetch(name, "2025" if name in current else "2024") for name in "bcdefgz"
    ]
    articles_df = ranking.rank_articles(
        make_input_df(
            spark, "crawl_runs", [{"run_id": 1, "started_at": timestamp_at()}]
        ),
        make_input_df(spark, "search_responses", responses),
        make_input_df(
            spark, "page_fetches", [*fetches, page_fetch("a", "", html=None)]
        ),
        [TAIPEI],
    )
    assert values(articles_df, "hot_rank", "source_url") == list(
        enumerate(map(blog_url, expected), 1)
    )


def test_page_texts_are_exploded_only_after_last_shuffle(spark, as_on_a_cluster):
    run_ids = range(-30, 900, 3)
    runs = [{"run_id": n, "started_at": timestamp_at(days=n)} for n in run_ids]
    responses = [search_response(0, "ab", run_id=n) for n in run_ids]
    articles_df = ranking.rank_articles(
        make_input_df(spark, "crawl_runs", runs),
        make_input_df(spark, "search_responses", responses),
        make_input_df(
            spark, "page_fetches", [page_fetch(name, "2025", name) for name in "ab"]
        ),
        [TAIPEI],
    )
    assert values(articles_df, "run_id", "fetched_at", "hot_rank", "description") == [
        (n, timestamp_at(days=n), *article)
        for n in run_ids
        for article in [(1, "2025 a"), (2, "2025 b")]
    ]
    assert "Generate inline" in get_executed_plan(articles_df).partition("Exchange")[0]
    run_partitions = set(values(articles_df.select("run_id", F.spark_partition_id())))
    assert len(run_partitions) == len(run_ids)
    assert (
        max(Counter(partition_id for _, partition_id in run_partitions).values())
        <= ranking.RUNS_PER_BATCH
    )


def test_ranked_files_are_partitioned_by_run_and_load_losslessly(
    spark, tmp_path, warehouse
):
    folder = write_tables(
        tmp_path / "data",
        crawl_runs=[{"run_id": 1, "started_at": timestamp_at(microseconds=5)}],
        search_responses=[search_response(0, "a")],
        page_fetches=[page_fetch("a", "2025壽星", '"🎂"\r\n\\ \u2028 end')],
    )
    rank.rank_and_load(Dataset(spark, folder), str(tmp_path / "ranked"), warehouse)

    (part_file,) = tmp_path.glob("ranked/*/run_id=1/part-*")
    line = gzip.decompress(part_file.read_bytes()).decode("utf-8")
    assert "2025壽星" in line and '"brand":null' in line
    assert list(json.loads(line)) == RANKED_ARTICLE.names
    loaded_df = warehouse.articles.read()
    assert values(loaded_df, "description", "fetched_at", "final_score", "rules") == [
        ('2025壽星 "🎂"\r\n\\ \u2028 end', timestamp_at(microseconds=5), 39.2, [])
    ]
    assert warehouse.rejected_lines.read().isEmpty()
    assert load.load_new_files(str(tmp_path / "ranked"), warehouse) == 0


def test_load_folder_appends_without_rewriting_existing_rows(tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.ndjson").write_text('{"hot_rank": "1"}\n42\n')
    load.load_folder(str(tmp_path / "inbox"), warehouse)
    mtimes_before = get_part_file_mtimes(warehouse.folder)
    load.load_folder(str(tmp_path / "inbox"), warehouse)
    assert values(warehouse.articles.read(), "hot_rank") == [1, 1]
    assert values(warehouse.rejected_lines.read(), "raw_line") == ["42", "42"]
    assert get_part_file_mtimes(warehouse.folder).items() > mtimes_before.items()


@pytest.mark.parametrize(
    "stopped_table", ["loaded_files", "articles", "rejected_lines"]
)
def test_files_are_loaded_exactly_once_after_crash(tmp_path, warehouse, stopped_table):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The truncated line is synthetic test data.
    (inbox / "b.ndjson").write_text('{}\n{}\n\n{"cut": \n')
    crash_after_commits(warehouse.named(stopped_table), commits=0)
    with pytest.raises(SimulatedCrash):
        load.load_new_files(str(inbox), warehouse)

    for name in ("a.ndjson", "c.ndjson"):
        (inbox / name).write_text("{}\n")
    warehouse = reopen_warehouse(warehouse)
    assert load.load_new_files(str(inbox), warehouse, files_per_load=2) == 3
    assert load.load_new_files(str(inbox), warehouse) == 0
    assert [name[0] for name in values(warehouse.articles.read(), "file_name")] == list(
        "abbc"
    )
    assert values(warehouse.rejected_lines.read(), "reason", "raw_line") == [
        ("blank", ""),
        ("malformed", '{"cut": '),
    ]


def test_late_or_duplicate_batch_does_not_overwrite_newer_articles(spark, warehouse):
    def make_batch(name: str, day: int):
        fetched_at = timestamp_at(days=day).isoformat()
        article = dict(city_key="c", source_url="u", title=name, fetched_at=fetched_at)
        lines = enumerate([json.dumps(article), "{}"], start=1)
        rows = [
            dict(file_name=name, line_no=line_no, raw_line=line)
            for line_no, line in lines
        ]
        return make_input_df(spark, "article_lines", rows)

    for batch_df in make_batch("new", 2), make_batch("old", 1), make_batch("old", 1):
        load.merge_articles(batch_df, warehouse)
    latest_df = warehouse.latest_articles.read()
    assert values(latest_df, "title", "first_fetched_at") == [
        ("new", timestamp_at(days=1))
    ]
    assert values(warehouse.unmerged_lines.read(), "reason") == ["missing_key"] * 2


def test_enriches_ids_above_watermark_and_backfills_skipped_ids(
    deals, places, warehouse
):
    target = warehouse.enriched_deals
    all_deals_df = deals(-1, 0, 1, 2, 2, 3, 5, 5)
    enrich.enrich_new_deals(deals(0, 1, 3), places, target)
    enrich.enrich_new_deals(all_deals_df, places, target)
    mtimes_before = get_part_file_mtimes(target.path)
    assert enrich.enrich_new_deals(all_deals_df, places, target) == []
    assert get_part_file_mtimes(target.path) == mtimes_before
    assert values(target.read(), "id") == [1, 3, 5, 5]

    assert values(
        enrich.backfill_deals(all_deals_df, places, target), "id", "reason"
    ) == [
        (-1, "id_not_positive"),
        (0, "id_not_positive"),
        (2, "late"),
    ]
    assert enrich.backfill_deals(all_deals_df, places, target).isEmpty()
    assert get_part_file_mtimes(target.path).items() > mtimes_before.items()


def test_enrichment_preserves_extra_columns_and_overwrites_place_columns(
    deals, places, warehouse
):
    extra_columns = {
        "place_query": F.lit("mine"),
        "rating": F.lit(1.0),
        "a.b": F.lit(7),
    }
    enrich.enrich_new_deals(
        deals(1).withColumns(extra_columns), places, warehouse.enriched_deals
    )
    stored_df = reopen_warehouse(warehouse).enriched_deals.read()
    assert values(stored_df, "place_query", "`a.b`") == [("mine", 7)]
    assert values(stored_df, "place_id", "rating") == [("臺北市", None)]


@pytest.mark.parametrize("finished_commits", [0, 1, 2])
def test_enrichment_resumes_without_data_loss_or_duplication(
    deals, places, warehouse, finished_commits
):
    ids = sorted([*range(1, 60), *range(1, 60, 2), *[20] * 9, 2**60 + 1])
    target = crash_after_commits(warehouse.enriched_deals, finished_commits)
    with pytest.raises(SimulatedCrash):
        enrich.enrich_new_deals(deals(*ids), places, target, commits=3)

    target, mtimes_before = reopen_warehouse(
        warehouse
    ).enriched_deals, get_part_file_mtimes(target.path)
    committed_ids = values(target.read(), "id")
    assert committed_ids == ids[: len(committed_ids)] != ids
    enrich.enrich_new_deals(deals(*ids), places, target)
    assert values(target.read(), "id") == ids
    assert get_part_file_mtimes(target.path).items() > mtimes_before.items()


def test_refresh_updates_only_changed_deals_and_preserves_duplicates(
    spark, places, warehouse
):
    target = warehouse.enriched_deals
    deals_df = make_input_df(spark, "deals", [deal(1), deal(1), deal(2, brand="別家")])
    enrich.enrich_new_deals(deals_df, places, target)
    before = dict(values(target.read(), "id", "cleaned_at"))

    updated_places_df = get_current_places(
        make_input_df(spark, "place_responses", [place_response("高雄市", "台北市")])
    )
    assert values(
        enrich.refresh_places(updated_places_df, target), "id", "change_kind"
    ) == [(1, "lost")]
    after = dict(values(target.read(), "id", "cleaned_at"))
    assert after[1] > before[1] and after[2] == before[2]
    assert values(target.read(), "id", "place_id") == [(1, None), (1, None), (2, None)]
    assert enrich.refresh_places(updated_places_df, target).isEmpty()


def test_labelling_supports_resume_rerun_and_full_refresh(spark, warehouse):
    restaurants_df = make_input_df(
        spark, "restaurants", [{"brand_id": n} for n in range(1, 5)]
    )
    replies = [
        model_reply(1, 1, error_text="429 slow down"),
        model_reply(1, 1, attempt=2),
        model_reply(1, 2, "台式"),
        model_reply(2, 1, error_text="400 refused"),
        model_reply(3, 1, "火鍋"),
        model_reply(4, 1, error_text="503 busy"),
        model_reply(99, 1),
    ]
    inputs = (
        restaurants_df,
        make_input_df(spark, "model_replies", replies),
        DEFAULT_VOCABULARY,
    )
    crash_after_commits(warehouse.labels, commits=1)
    with pytest.raises(SimulatedCrash):
        label.label_from_replies(*inputs, warehouse)

    warehouse = reopen_warehouse(warehouse)
    label.label_from_replies(*inputs, warehouse)
    mtimes_before = get_part_file_mtimes(warehouse.folder)
    label.label_from_replies(*inputs, warehouse)
    assert get_part_file_mtimes(warehouse.folder) == mtimes_before
    assert values(warehouse.labels.read(), "pass_no", "cuisine_category") == [
        (1, "日式"),
        (2, "台式"),
    ]
    assert values(warehouse.rejected_calls.read(), "reason") == [
        "bad_cuisine",
        "call_failed",
    ]

    corrected_df = make_input_df(spark, "model_replies", [model_reply(3, 1)])
    label.label_from_replies(
        restaurants_df, corrected_df, DEFAULT_VOCABULARY, warehouse, start_over=True
    )
    assert values(warehouse.labels.read(), "brand_id") == [3]
    assert warehouse.rejected_calls.read().isEmpty()


def test_model_labelling_enforces_vocabulary_and_skips_completed_calls(
    spark, warehouse
):
    # Stub generative model that returns synthetic responses.
    def stub_model(instruction: str, schema: dict):
        def predict(prompt: str) -> str:
            fields = schema["properties"]
            assert all(name in instruction for name in fields["promo_type"]["enum"])
            assert all(meaning in instruction for meaning in LABEL_MEANINGS.values())
            if "refuses" in prompt:
                raise RuntimeError("400 refused")
            formats = ["unheard of"] if "invents" in prompt else []
            choices = {
                name: field.get("enum", ["text"])[0] for name, field in fields.items()
            }
            return json.dumps({**choices, "restaurant_category": formats})

        return predict

    def unreachable_model(*_):
        raise ConnectionError

    rows = [
        dict(brand_id=n, brand=name)
        for n, name in enumerate(["obeys", "invents", "refuses"])
    ]
    restaurants_df = make_input_df(spark, "restaurants", rows)
    label.label_with_model(
        restaurants_df, stub_model, DEFAULT_VOCABULARY, warehouse, commits=2
    )
    label.label_with_model(
        restaurants_df, unreachable_model, DEFAULT_VOCABULARY, warehouse
    )
    assert values(warehouse.labels.read()) == [(0, 1, "不限制", [], "免費贈送", "text")]
    assert values(warehouse.rejected_calls.read(), "reason") == [
        "bad_format",
        "call_failed",
    ]


def test_rewrite_falls_back_to_cleaned_description(spark, warehouse):
    def stub_model(*_):
        return lambda prompt: "好" * 60 if "first" in prompt else 1 / 0

    rows = [
        dict(brand_id=1, description="first"),
        dict(brand_id=2, description="<b>second</b>"),
    ]
    restaurants_df = make_input_df(spark, "restaurants", rows)
    assert values(
        label.rewrite_descriptions(restaurants_df, stub_model, warehouse)
    ) == [
        (1, "好" * 60, True, None, True),
        (2, "second", False, "division by zero", False),
    ]


def test_term_labelling_is_idempotent_and_quarantines_missing_promo_type(
    spark, warehouse
):
    rows = [dict(brand_id=1, title="日式火鍋", promo_type="帳單折扣"), dict(brand_id=2)]
    restaurants_df = make_input_df(spark, "restaurants", rows)
    for _ in range(2):
        label.label_from_terms(restaurants_df, DEFAULT_VOCABULARY, warehouse)
    assert values(warehouse.term_labels.read()) == [
        (1, "日式", ["火鍋"], "帳單折扣", "")
    ]
    assert values(warehouse.unlabelled.read(), "brand_id", "reason") == [
        (2, "no_promo_type")
    ]


def test_rerun_overwrites_catalog_and_includes_late_arriving_deals(
    spark, tmp_path, warehouse
):
    other_tables = dict(
        place_responses=[place_response("台北市")],
        restaurants=[dict(brand_id=7, brand=" 好鍋")],
        model_replies=[model_reply(7, 1)],
    )
    for ids in [5], [0, 2, 5, 5, 9]:
        folder = write_tables(
            tmp_path / f"{len(ids)}", deals=list(map(deal, ids)), **other_tables
        )
        catalog.publish_catalog(Dataset(spark, folder), warehouse)
    mtimes_before = get_part_file_mtimes(warehouse.folder)
    catalog.publish_catalog(Dataset(spark, folder), warehouse)
    assert get_part_file_mtimes(warehouse.folder) == mtimes_before
    assert values(
        warehouse.catalog.read(), "id", "city_key", "place_id", "cuisine_category"
    ) == [(deal_id, "taipei", "台北市", "日式") for deal_id in (2, 5, 9)]


def test_unknown_brands_are_added_to_restaurant_list_once(spark, warehouse):
    restaurants_df = make_input_df(
        spark, "restaurants", [dict(brand_id=7, brand="好鍋"), dict(brand_id=9)]
    )
    deals_df = make_input_df(
        spark, "deals", [deal(1), deal(2, brand="New"), deal(3, brand="NEW ")]
    )
    for _ in range(2):
        catalog.extend_restaurant_list(deals_df, restaurants_df, warehouse.restaurants)
    assert values(warehouse.restaurants.read(), "brand_id", "brand") == [
        (7, "好鍋"),
        (9, None),
        (DERIVED_ID_RANGE[0], "NEW "),
    ]


def test_rerun_joins_deals_to_correct_labels_and_current_places(
    spark, tmp_path, warehouse
):
    def run_pipeline(name: str, **tables: list[dict]) -> list[tuple]:
        dataset = Dataset(spark, write_tables(tmp_path / name, **tables))
        brands_df = catalog.extend_restaurant_list(
            dataset.deals, dataset.restaurants, warehouse.restaurants
        )
        catalog.publish_catalog(dataset, warehouse)
        return values(brands_df, "brand_key", "brand_id", "listed_id")

    late_id, new_id = DERIVED_ID_RANGE[:2]
    rows = [deal(1), deal(2, brand="New"), deal(3, brand="Late")]
    restaurants = [dict(brand_id=7, brand="好鍋")]
    responses = [place_response("台北市舊址")]
    first_result = run_pipeline(
        "first",
        deals=rows,
        restaurants=restaurants,
        place_responses=responses,
        model_replies=[],
    )
    assert first_result == [
        ("late", late_id, None),
        ("new", new_id, None),
        ("好鍋", 7, 7),
    ]

    second_result = run_pipeline(
        "second",
        deals=[*rows, deal(4, brand="Other"), deal(5)],
        restaurants=[
            *restaurants,
            dict(brand_id=8, brand="Other"),
            dict(brand_id=9, brand="LATE"),
        ],
        place_responses=[
            *responses,
            place_response("台北市新址", requested_at=timestamp_at(days=1)),
        ],
        model_replies=[
            model_reply(7, 1),
            model_reply(8, 1, "韓式"),
            model_reply(new_id, 1, "台式"),
        ],
    )
    assert second_result == [
        ("late", 9, 9),
        ("new", new_id, None),
        ("other", 8, 8),
        ("好鍋", 7, 7),
    ]
    assert values(
        warehouse.catalog.read(), "id", "brand_id", "cuisine_category", "place_id"
    ) == [
        (1, 7, "日式", "台北市新址"),
        (2, new_id, "台式", None),
        (3, 9, None, None),
        (4, 8, "韓式", None),
        (5, 7, "日式", "台北市新址"),
    ]


def test_restaurant_list_rejects_collision_with_derived_id(spark, deals, warehouse):
    empty_df = make_input_df(spark, "restaurants", [])
    catalog.extend_restaurant_list(deals(1), empty_df, warehouse.restaurants)
    conflicting_df = make_input_df(
        spark, "restaurants", [dict(brand_id=DERIVED_ID_RANGE[0], brand="Other")]
    )
    with pytest.raises(ValueError, match="now uses the id"):
        catalog.extend_restaurant_list(deals(1), conflicting_df, warehouse.restaurants)


def test_each_labelling_pass_is_committed_separately(spark, warehouse):
    restaurants_df = make_input_df(spark, "restaurants", [{"brand_id": 1}])
    replies_df = make_input_df(
        spark, "model_replies", [model_reply(1, n) for n in range(1, 21)]
    )
    label.label_from_replies(restaurants_df, replies_df, DEFAULT_VOCABULARY, warehouse)
    assert len(warehouse.labels.commits()) == 20
    assert values(warehouse.labels.read_commit(warehouse.labels.last()), "pass_no") == [
        20
    ]


def test_rerun_retries_only_calls_with_transient_errors(spark, warehouse):
    def rate_limited_model(*_):
        def predict(prompt: str) -> str:
            if "busy" in prompt:
                raise RuntimeError("429 slow down")
            return "first"

        return predict

    rows = [dict(brand_id=n, description="calm" if n else "busy") for n in range(40)]
    restaurants_df = make_input_df(spark, "restaurants", rows)
    no_retries = RetryPolicy(max_attempts=1)
    with pytest.warns(UserWarning, match="passing errors: 1"):
        first_run_df = label.rewrite_descriptions(
            restaurants_df, rate_limited_model, warehouse, retries=no_retries
        )
    assert values(first_run_df, "description") == ["busy", *["first"] * 39]
    assert len(warehouse.rewriting_calls.commits()) == label.MIN_CALL_COMMITS > 1
    second_run_df = label.rewrite_descriptions(
        restaurants_df, lambda *_: lambda _: "second", warehouse
    )
    assert values(second_run_df, "description") == [*["first"] * 39, "second"]


@pytest.mark.parametrize("stopped_table", ["ranked_runs", "loaded_files"])
def test_incremental_ranking_adds_only_new_crawl_runs(
    spark, tmp_path, warehouse, stopped_table
):
    def make_dataset(*run_ids: int) -> Dataset:
        folder = write_tables(
            tmp_path / f"data-{len(run_ids)}",
            crawl_runs=[
                {"run_id": run_id, "started_at": timestamp_at(days=run_id)}
                for run_id in run_ids
            ],
            search_responses=[
                search_response(0, "a", run_id=run_id) for run_id in (1, 5, 99)
            ],
            page_fetches=[page_fetch("a", "2025")],
        )
        return Dataset(spark, folder)

    output_dir = str(tmp_path / "ranked")
    updated_dataset = make_dataset(1, 5, 6)
    rank.rank_and_load(make_dataset(5), output_dir, warehouse)
    crash_after_commits(warehouse.named(stopped_table), commits=0)
    with pytest.raises(SimulatedCrash):
        rank.rank_and_load(updated_dataset, output_dir, warehouse)

    warehouse = reopen_warehouse(warehouse)
    mtimes_before = get_part_file_mtimes(tmp_path)
    rank.rank_and_load(updated_dataset, output_dir, warehouse)
    mtimes_after = get_part_file_mtimes(tmp_path)
    rank.rank_and_load(updated_dataset, output_dir, warehouse)
    assert (
        get_part_file_mtimes(tmp_path).items()
        == mtimes_after.items()
        > mtimes_before.items()
    )
    assert values(rank.loaded_rankings(warehouse), "run_id", "ranking_no") == [
        (1, 2),
        (5, 1),
    ]
    assert values(warehouse.ranked_runs.read(), "run_id") == [1, 5, 6]


def test_load_warns_about_skipped_hidden_files(tmp_path, warehouse):
    (tmp_path / "inbox" / "day").mkdir(parents=True)
    for name in ("a.ndjson", "_b.ndjson", "day/.c.ndjson", "day/_SUCCESS"):
        (tmp_path / "inbox" / name).write_text("{}\n")
    with pytest.warns(UserWarning, match=r": _b\.ndjson, day/\.c\.ndjson$"):
        assert load.load_new_files(str(tmp_path / "inbox"), warehouse) == 1


def test_deal_ids_increase_across_batches_after_crash(tmp_path, places, warehouse):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    article = {"city_name": "台北", "rules": [{"brand": "好鍋"}, {"brand": "別家"}]}
    (inbox / "z.ndjson").write_text(f"[]\n{json.dumps(article)}\n")
    load_and_enrich(str(inbox), places, warehouse)

    (inbox / "a.ndjson").write_text(json.dumps({"city_name": "台北", "title": "好鍋"}))
    crash_after_commits(warehouse.article_deals, commits=0)
    with pytest.raises(SimulatedCrash):
        load_and_enrich(str(inbox), places, warehouse)
    for _ in range(2):
        load_and_enrich(str(inbox), places, reopen_warehouse(warehouse))
    enriched_df = warehouse.enriched_article_deals.read()
    assert values(
        enriched_df, "id", "delivery_no", "file_name", "line_no", "rule_no", "place_id"
    ) == [
        (1, 1, "z.ndjson", 2, 1, "臺北市"),
        (2, 1, "z.ndjson", 2, 2, None),
        (3, 2, "a.ndjson", 1, 0, "臺北市"),
    ]
    assert values(warehouse.rejected_lines.read(), "line_no", "reason") == [
        (1, "not_object")
    ]


def test_publish_offers_deduplicates_and_keeps_latest_non_null_conditions(
    spark, warehouse
):
    duplicate_deal = deal(
        -1, rule_text="五折", source_url="u", need_member=True, expire_date="old"
    )
    rows = [
        duplicate_deal,
        duplicate_deal,
        deal(
            2,
            brand=" 好鍋",
            city_name="臺北",
            rule_text="五折\u3000",
            need_member=False,
        ),
        deal(3, rule_text="五折", source_url="u", loaded_at=timestamp_at(days=-1)),
        deal(4, rule_text=" "),
        deal(5, brand="NULL", rule_text="五折"),
    ]
    for _ in range(2):
        catalog.publish_offers(make_input_df(spark, "deals", rows), warehouse.offers)
    assert values(warehouse.offers.read()) == [
        (
            "好鍋",
            "台北",
            "五折",
            3,
            1,
            timestamp_at(days=-1),
            timestamp_at(),
            False,
            None,
            "old",
        )
    ]

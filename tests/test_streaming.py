"""Tests for the streaming queries, restarting from a checkpoint for each input batch."""

from __future__ import annotations

import os
import re
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from perkmill.plans.enrichment import get_current_places
from perkmill.settings import DEFAULT_VOCABULARY
from perkmill.sources import files
from perkmill.sources import table as table_module
from perkmill.sources.table import Table
from perkmill.sources.warehouse import Warehouse, get_history_table
from perkmill.streaming import articles, deals, labels, search
from perkmill.streaming.runtime import stream_log, stream_with_all_columns
from tests.records import (
    TAIPEI,
    blog_url,
    deal,
    model_reply,
    place_response,
    search_response,
)
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    make_input_df,
    crash_after_commits,
    values,
    write_tables,
)


class FileStreamSource:
    def __init__(self, spark, folder: Path, log_name: str):
        folder.mkdir()
        self.folder, self.log = folder, log_name
        self.stream = stream_log(spark, log_name, str(folder))

    def deliver(self, *rows: dict) -> None:
        write_tables(self.folder / uuid.uuid4().hex, **{self.log: list(rows)})


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda log_name: FileStreamSource(spark, tmp_path / log_name, log_name)


def crash_before_checkpoint(table: Table) -> None:
    """Make the next append crash after the table commit but before the stream checkpoints."""
    original_append = table.append

    def append_then_crash(df, tag: str) -> None:
        table.append = original_append
        original_append(df, tag)
        raise SimulatedCrash

    table.append = append_then_crash


def test_replayed_and_old_article_files_are_loaded_exactly_once(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.ndjson").write_text("{}\n{}\n[]\n")
    crash_after_commits(warehouse.rejected_lines, commits=0)
    with pytest.raises(StreamingQueryException):
        articles.load_articles(str(folder), warehouse).awaitTermination()

    (folder / "b.ndjson").write_text("{}\n")
    old_timestamp = timestamp_at(days=-400).timestamp()
    os.utime(folder / "b.ndjson", (old_timestamp, old_timestamp))
    warehouse = Warehouse(spark, warehouse.folder)
    articles.load_articles(str(folder), warehouse).awaitTermination()
    assert values(warehouse.articles.read(), "file_name") == [
        "a.ndjson",
        "a.ndjson",
        "b.ndjson",
    ]
    assert values(warehouse.rejected_lines.read(), "reason") == ["not_object"]


def test_running_stream_enriches_late_and_duplicate_deals(spark, inbox, warehouse):
    source = inbox("deals")
    places_df = get_current_places(
        make_input_df(spark, "place_responses", [place_response("台北市")])
    )
    query = deals.enrich_deals(
        source.stream, places_df, warehouse.live_deals, interval="1 second"
    )
    try:
        for ids in [5], [0, 2, 5]:
            source.deliver(*map(deal, ids))
            query.processAllAvailable()
    finally:
        query.stop()
    deals.enrich_deals(
        source.stream, places_df, warehouse.live_deals
    ).awaitTermination()
    enriched_df = warehouse.live_deals.read()
    assert values(enriched_df, "id", "place_id") == [
        (n, "台北市") for n in (0, 2, 5, 5)
    ]


def test_joins_only_fresh_place_responses_regardless_of_arrival_order(inbox, warehouse):
    deal_source = inbox("deals")
    place_source = inbox("place_responses")
    target = warehouse.fresh_places

    def run_batch() -> list:
        deals.fresh_places(
            deal_source.stream, place_source.stream, target
        ).awaitTermination()
        return values(target.read(), "id", "lookup_id", "place_id")

    deal_source.deliver(
        deal(1, loaded_at=timestamp_at(hours=-2, microseconds=-1)),
        deal(2, loaded_at=timestamp_at(hours=-2)),
        deal(3, loaded_at=timestamp_at(hours=720)),
        deal(4, loaded_at=timestamp_at(hours=720, microseconds=1)),
    )
    assert run_batch() == [(n, None, None) for n in (1, 2, 3, 4)]

    place_source.deliver(place_response("台北市", lookup_id=7))
    expected = [(1, None, None), (2, 7, "台北市"), (3, 7, "台北市"), (4, None, None)]
    assert run_batch() == expected

    deal_source.deliver(
        deal(5, loaded_at=timestamp_at(hours=720)),
        deal(3, loaded_at=timestamp_at(hours=720)),
    )
    assert run_batch() == [*expected, (5, 7, "台北市")]


def test_late_reply_retracts_labels(spark, inbox, warehouse):
    source = inbox("model_replies")
    target = warehouse.live_labels
    restaurants_df = make_input_df(
        spark, "restaurants", [{"brand_id": n} for n in (1, 2, 3)]
    )

    def run_batch(*rows: dict) -> list:
        source.deliver(*rows)
        query = labels.current_labels(
            source.stream, restaurants_df, DEFAULT_VOCABULARY, target
        )
        query.awaitTermination()
        return values(target.read(), "brand_id", "pass_no")

    second_attempts = [model_reply(brand_id, 2, attempt=2) for brand_id in (1, 2, 3)]
    assert run_batch(model_reply(1, 1), *second_attempts) == [(1, 2), (2, 2), (3, 2)]
    first_attempts = model_reply(1, 2, body="{"), model_reply(3, 2, error_text="400")
    assert run_batch(*first_attempts) == [(1, 1), (2, 2)]


def test_late_search_page_can_reorder_or_clear_ranking(spark, inbox, warehouse):
    source = inbox("search_responses")
    target = warehouse.live_rankings
    runs_df = make_input_df(
        spark, "crawl_runs", [{"run_id": 1, "started_at": timestamp_at()}]
    )
    pages_df = spark.createDataFrame(
        [(blog_url(name), "2025", 10) for name in "abc"],
        "url string, title string, text_length int",
    )

    def run_batch(*rows: dict) -> list:
        source.deliver(*rows)
        search.rank_articles(
            source.stream, runs_df, pages_df, [TAIPEI], target
        ).awaitTermination()
        return values(target.read(), "hot_rank", "source_url")

    unreachable_page = search_response(0, "b", page_no=2)
    assert run_batch(unreachable_page, search_response(1, "c", attempt=2)) == [
        (1, blog_url("c"))
    ]
    assert run_batch(search_response(0, "a", attempt=2)) == [
        (1, blog_url("a")),
        (2, blog_url("b")),
    ]
    assert run_batch(search_response(0, ""), search_response(1, "")) == []


def test_url_is_queued_once_when_batch_is_replayed(inbox, warehouse):
    source = inbox("search_responses")
    queue = warehouse.url_queue
    source.deliver(search_response(0, "abax", response_id=5))
    crash_before_checkpoint(queue)
    with pytest.raises(StreamingQueryException):
        search.queue_new_urls(source.stream, queue).awaitTermination()

    source.deliver(
        search_response(0, "bc", response_id=1, page_no=4),
        search_response(0, "d", http_status=500),
    )
    search.queue_new_urls(source.stream, queue).awaitTermination()
    queued = values(queue.read(), "url", "response_id")
    assert queued == [(blog_url("a"), 5), (blog_url("b"), 5), (blog_url("c"), 1)]


def test_call_is_counted_once_per_sliding_window(inbox, warehouse):
    source = inbox("search_responses")
    target = warehouse.error_windows
    throttled = search_response(
        0, "", requested_at=timestamp_at(minutes=5), http_status=429
    )
    timed_out = search_response(
        0, "", requested_at=timestamp_at(seconds=299.999999), http_status=None
    )
    for batch in [throttled, search_response(0, "")], [throttled, timed_out]:
        source.deliver(*batch)
        search.error_windows(source.stream, target).awaitTermination()
    assert values(target.read()) == [
        (timestamp_at(minutes=-5), 2, 0, 1, 1 / 2),
        (timestamp_at(), 3, 1, 2, 2 / 3),
        (timestamp_at(minutes=5), 1, 1, 1, 1),
    ]


def test_late_call_merges_two_throttle_episodes(inbox, warehouse):
    source = inbox("search_responses")
    target = warehouse.throttle_episodes
    calls_by_second = {
        second: search_response(
            0, "", requested_at=timestamp_at(seconds=second), http_status=429
        )
        for second in (0, 60, 120, 180.000001)
    }

    def run_batch(*seconds: float) -> list:
        source.deliver(*(calls_by_second[second] for second in seconds))
        search.throttle_episodes(source.stream, target).awaitTermination()
        return values(target.read(), "first_at", "n_calls")

    assert len(run_batch(0, 120, 180.000001)) == 3
    warehouse.named("throttle_episodes.history").compact()
    assert run_batch(60, 120) == [
        (timestamp_at(), 3),
        (timestamp_at(seconds=180.000001), 1),
    ]


def test_url_is_queued_once_when_clock_moves_backward(inbox, warehouse):
    source = inbox("search_responses")
    queue = warehouse.url_queue
    source.deliver(search_response(0, "a"))
    search.queue_new_urls(source.stream, queue).awaitTermination()
    source.deliver(search_response(0, "ab"))
    with pytest.raises(StreamingQueryException):
        search.queue_new_urls(
            source.stream, crash_after_commits(queue, commits=0)
        ).awaitTermination()

    # The failed batch is replayed with its checkpointed timestamp, so reset that to 1970.
    file_system, offsets_path = files.get_fs_and_path(
        warehouse.spark, f"{queue.path}.progress/offsets/1"
    )
    offsets = re.sub(
        r'(?<="batchTimestampMs":)\d+', "1", Path(offsets_path.toString()).read_text()
    )
    output_stream = file_system.create(offsets_path)
    output_stream.write(offsets.encode())
    output_stream.close()
    queue = Warehouse(warehouse.spark, warehouse.folder).url_queue
    search.queue_new_urls(source.stream, queue).awaitTermination()
    assert values(queue.read(), "url") == [blog_url("a"), blog_url("b")]


def test_batch_writes_only_changed_deals(inbox, warehouse):
    deal_source = inbox("deals")
    place_source = inbox("place_responses")
    target = warehouse.fresh_places

    def run_batch_and_read_commit() -> list:
        deals.fresh_places(
            deal_source.stream, place_source.stream, target
        ).awaitTermination()
        return values(target.read_commit(target.last()), "id", "lookup_id")

    deal_source.deliver(
        *(deal(day, loaded_at=timestamp_at(days=day)) for day in range(100))
    )
    place_source.deliver(
        place_response("台北市", lookup_id=1, requested_at=timestamp_at(days=53))
    )
    assert len(run_batch_and_read_commit()) == 100

    deal_source.deliver(
        deal(200, loaded_at=timestamp_at(days=-1)),
        deal(201, loaded_at=timestamp_at(days=83)),
    )
    assert run_batch_and_read_commit() == [(200, None), (201, 1)]
    place_source.deliver(
        place_response("台北市", lookup_id=2, requested_at=timestamp_at(days=50))
    )
    assert run_batch_and_read_commit() == [(50, 2), (51, 2), (52, 2)]
    assert target.read().count() == 102


def test_late_rows_read_and_compact_only_affected_weekly_partitions(
    inbox, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_OPEN_UPDATES", 2)
    source = inbox("search_responses")
    target = warehouse.error_windows
    source.deliver(
        *(search_response(0, "", requested_at=timestamp_at(weeks=n)) for n in range(5))
    )
    search.error_windows(source.stream, target).awaitTermination()
    weeks = target.last().parts
    original_read = Table.read
    partitions_read = set()

    def read_and_track_partitions(table: Table, parts=None):
        df = original_read(table, parts)
        partitions_read.update(
            int(re.search(r"part=(\d+)", path)[1]) for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Table, "read", read_and_track_partitions)
    source.deliver(
        *(search_response(0, "", requested_at=timestamp_at(weeks=n)) for n in (0, 4))
    )
    search.error_windows(source.stream, target).awaitTermination()
    assert partitions_read == {weeks[0], weeks[4]}
    for table in target, get_history_table(target):
        assert (table.last().kind, table.last().parts) == (
            "replace",
            [weeks[0], weeks[4]],
        )
    assert values(target.read(), "n_calls") == [1] * 6 + [2] * 4


def test_new_source_columns_propagate_to_enriched_table(spark, tmp_path, warehouse):
    folder = tmp_path / "deals"
    target = warehouse.live_deals
    folder.mkdir()
    places_df = get_current_places(
        make_input_df(spark, "place_responses", [place_response("台北市")])
    )

    def run_batch() -> None:
        deal_stream = stream_with_all_columns(spark, "deals", str(folder))
        deals.enrich_deals(deal_stream, places_df, target).awaitTermination()

    run_batch()
    for deal_id, extra_expr in enumerate(["-1 as rating", "7 as gained"], start=1):
        base_df = make_input_df(spark, "deals", [deal(deal_id)])
        extended_df = base_df.selectExpr("*", "array(id) as extra", extra_expr)
        extended_df.write.parquet(str(folder / str(deal_id)))
        run_batch()
    assert values(target.read(), "id", "extra", "gained", "rating") == [
        (1, [1], None, None),
        (2, [2], 7, None),
    ]

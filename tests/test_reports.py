"""Test reports against hand-computed results on small inputs with ties, nulls and duplicates."""

from __future__ import annotations

import json
from datetime import date

import pytest

from perkmill.queries.registry import discover_queries
from perkmill.settings import SearchTemplate
from tests.records import (
    blog_url,
    deal,
    model_reply,
    page_fetch,
    place_response,
    search_response,
)
from tests.support import timestamp_at, values, write_tables

CITIES = [
    dict(city_key="taipei", city_name="台北", city_ord=0, quota=2),
    dict(city_key="tainan", city_name="台南", city_ord=1, quota=1),
]
A, B, C = map(blog_url, "abc")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list[dict]) -> list[tuple]:
        return values(
            discover_queries()[name](spark, write_tables(tmp_path / name, **tables))
        )

    return run_report


def make_crawl_tables() -> dict[str, list[dict]]:
    """Build input tables for three crawl runs.

    Runs 1 and 2 have the same start time. Run 0 starts later and has no log records.
    Taipei ranks a, b and then b, a. Tainan ranks c and then a, both from searches with no city.
    Rank 1 scores 0.6 * 40 + 0.4 * 38 = 39.2, and rank 2 scores 38.6.
    """
    duplicate_response = search_response(0, "axbamo")
    return dict(
        cities=CITIES,
        crawl_runs=[
            dict(run_id=n, started_at=timestamp_at(days=day))
            for n, day in [(2, 0), (1, 0), (0, 1)]
        ],
        search_responses=[
            duplicate_response,
            duplicate_response,
            search_response(4, "c", city_key=None),
            search_response(0, "ba", run_id=2),
            search_response(4, "a", run_id=2, city_key=None),
        ],
        page_fetches=[
            page_fetch("a", "2025"),
            page_fetch("b", "2025"),
            page_fetch("c", "2025", "台北、臺南、台北"),
            page_fetch("o", "2024"),
        ],
    )


def test_rank_movements(report):
    assert report("rank_movements", **make_crawl_tables()) == [
        (0, "tainan", A, 2, None, 1, "dropped"),
        (0, "taipei", A, 2, None, 2, "dropped"),
        (0, "taipei", B, 2, None, 1, "dropped"),
        (1, "tainan", C, None, 1, None, "new"),
        (1, "taipei", A, None, 1, None, "new"),
        (1, "taipei", B, None, 2, None, "new"),
        (2, "tainan", A, 1, 1, None, "new"),
        (2, "tainan", C, 1, None, 1, "dropped"),
        (2, "taipei", A, 1, 2, 1, "down"),
        (2, "taipei", B, 1, 1, 2, "up"),
    ]


def test_leaderboard_breaks_ties_by_url(report):
    assert report("article_leaderboard", **make_crawl_tables()) == [
        ("tainan", 1, A, 39.2, 1, 1, timestamp_at()),
        ("tainan", 2, C, 39.2, 1, 1, timestamp_at()),
        ("taipei", 1, A, 77.8, 2, 1, timestamp_at()),
        ("taipei", 2, B, 77.8, 2, 1, timestamp_at()),
    ]


def test_score_weight_sensitivity(report):
    # Rank 8 gets a 7-point length bonus and overtakes rank r if p * (8 - r) < 7 * (100 - p).
    tables = make_crawl_tables() | dict(
        cities=[CITIES[0] | {"quota": 8}],
        search_responses=[search_response(0, "abcdefgh")],
        page_fetches=[
            page_fetch(name, "2025", "字" * 900 * (name == "h")) for name in "abcdefgh"
        ],
    )
    assert report("score_weight_sensitivity", **tables) == [
        *((percent, "taipei", 8, 8, 14 / 8, 1) for percent in (0, 20, 40)),
        (60, "taipei", 8, 5, 8 / 8, 0),
        (80, "taipei", 8, 2, 2 / 8, 0),
        (100, "taipei", 8, 0, 0, 0),
    ]


def test_tied_scores_keep_their_ranks_for_all_weights(report):
    assert {
        row[3:] for row in report("score_weight_sensitivity", **make_crawl_tables())
    } == {(0, 0, 0)}


def test_fallback_city_audit(report):
    assert report("fallback_city_audit", **make_crawl_tables()) == [
        (1, "tainan", 1, C, ["tainan", "taipei"], True),
        (2, "tainan", 1, A, [], False),
    ]


def test_city_overlap_counts_shared_urls_within_same_run_only(report):
    assert report("city_result_overlap", **make_crawl_tables()) == [
        ("tainan", "taipei", 1, 5, 0.2)
    ]


def test_city_overlap_ratio_is_null_without_articles(report):
    tables = make_crawl_tables() | {"search_responses": []}
    assert report("city_result_overlap", **tables) == [("tainan", "taipei", 0, 0, None)]


def test_rank_funnel(report):
    assert report("rank_funnel", **make_crawl_tables()) == [
        (0, "tainan", 0, 0, 0, 0, 0, 0, 0, 1),
        (0, "taipei", 0, 0, 0, 0, 0, 0, 0, 2),
        (1, "tainan", 1, 1, 1, 1, 1, 1, 1, 0),
        (1, "taipei", 7, 6, 5, 5, 4, 3, 2, 0),
        (2, "tainan", 1, 1, 1, 1, 1, 1, 1, 0),
        (2, "taipei", 3, 3, 2, 2, 2, 2, 2, 0),
    ]


def test_search_retry_list(report):
    templates = [(0, False, "{city} 壽星"), (4, True, "壽星"), (5, True, "生日")]
    actual = report(
        "search_retry_list",
        cities=CITIES,
        search_templates=[SearchTemplate(*fields)._asdict() for fields in templates],
        crawl_runs=[dict(run_id=1, started_at=timestamp_at())],
        search_responses=[
            *[search_response(0, "a")] * 2,
            search_response(0, "", page_no=2, http_status=None),
            search_response(0, "b", page_no=3),
            search_response(0, "", city_key="tainan", http_status=429),
            search_response(0, "", city_key="tainan", attempt=2),
            *(search_response(4, "a", city_key=None, page_no=n) for n in (1, 2)),
            *(search_response(5, "a", city_key=None, page_no=n) for n in (1, 2, 3)),
        ],
    )
    assert actual == [
        (1, None, 4, 3, "missing", "壽星", 21),
        (1, "taipei", 0, 2, "failed", "台北 壽星", 11),
    ]


def test_page_title_history(report):
    def make_fetch(fetch_id: int, day: int, title: str, **overrides) -> dict:
        return page_fetch(
            "a",
            title,
            fetch_id=fetch_id,
            fetched_at=timestamp_at(days=day),
            **overrides,
        )

    fetches = [
        *[make_fetch(9, 0, "2024")] * 2,
        make_fetch(8, 1, "Not found", http_status=404),
        make_fetch(7, 1, "", html=None),
        make_fetch(6, 1, "Timed out", http_status=None),
        make_fetch(5, 2, " 2024 "),
        make_fetch(4, 3, "2024"),
        make_fetch(3, 3, "2025"),
        page_fetch("b", "", fetch_id=1, html="<p>no title"),
    ]
    assert report("page_title_history", page_fetches=fetches) == [
        (A, 1, "2024", timestamp_at(), timestamp_at(days=3), 2, False),
        (A, 2, "2025", timestamp_at(days=3), timestamp_at(days=3), 1, True),
        (A, 3, "2024", timestamp_at(days=3), None, 1, False),
        (B, 1, "", timestamp_at(), None, 1, False),
    ]


def test_article_link_authority(report):
    ignored_links = f'<a href="{A}"><a href="{blog_url("z")}"><!-- <a href="{C}"> --><a href=\'{C}\'>'
    fetches = [
        *[page_fetch("a", "", f'<A HREF="{B}"><a href="{B[:-1]}&#47;">{ignored_links}')]
        * 2,
        page_fetch("b", "", f'<a href="{A}">', fetch_id=-2),
        page_fetch("b", "", fetch_id=-1),
        page_fetch("c", "", f'<a href="{B}">'),
        page_fetch("c", "", html=None, fetched_at=timestamp_at(days=1)),
    ]
    # The only edges are a -> b and c -> b, so b = a + 0.85 * (a + c) and a = c = 1 / 4.7.
    low_score, high_score = (
        pytest.approx(weight / 4.7, abs=1e-4) for weight in (1, 2.7)
    )
    actual = report("article_link_authority", page_fetches=fetches)
    assert actual == [(A, 0, 1, low_score), (B, 2, 0, high_score), (C, 0, 1, low_score)]


def test_model_call_outcomes(report):
    replies = [
        *[model_reply(1, 1, error_text="code 14290")] * 2,
        model_reply(1, 1, attempt=2, reply_id=-1, error_text="400"),
        model_reply(1, 1, attempt=2, reply_id=-2, body=None),
        model_reply(1, 1, attempt=3, error_text="503"),
        model_reply(1, 2, reply_id=-3, error_text="resource exhausted"),
        *(model_reply(2, 1, attempt=n, error_text="503") for n in range(1, 8)),
    ]
    assert report("model_call_outcomes", model_replies=replies) == [
        (1, 1, "answered", -2, 1, 2),
        (1, 2, "failed", -3, 0, 0),
        (2, 1, "pending", None, 7, 2 + 4 + 8 + 16 + 32 + 60 + 60),
    ]


def test_active_deals_by_month(report):
    deals = [
        *[deal(1, expire_date=" 2025年4月1日", city_name="臺北 ")] * 2,
        deal(2, expire_date="2025/2/30"),
        deal(3, expire_date="2025-02-28"),
        deal(4, city_name=None, loaded_at=timestamp_at(days=61)),
    ]
    assert report("active_deals_by_month", deals=deals) == [
        ("", date(2025, 5, 1), 0, 1, 0),
        ("台北", date(2025, 3, 1), 1, 1, 0),
        ("台北", date(2025, 4, 1), 1, 1, 1),
        ("台北", date(2025, 5, 1), 0, 1, 0),
    ]


def test_brand_condition_votes(report):
    deals = [
        deal(1, source_url="u", need_member=False, only_birthday_month=True),
        *[deal(2, source_url="u", need_member=True)] * 2,
        deal(3, source_url="u"),
        deal(4, need_member=True),
        deal(5, need_member=False, brand="好鍋　"),
        deal(6, need_member=True, brand="Null"),
    ]
    assert report("brand_condition_votes", deals=deals) == [
        ("好鍋", "need_member", 1, 1, None, True),
        ("好鍋", "only_birthday_month", 1, 0, True, False),
    ]


def make_ratings_response(*ratings: tuple, **overrides) -> dict:
    """Build a response with one entry for place 'p' per (rating, review count) pair."""
    places = [
        dict(id="p", formattedAddress="台北", rating=r, userRatingCount=n)
        for r, n in ratings
    ]
    return place_response(body=json.dumps({"places": places}), **overrides)


def test_deal_facet_counts(report):
    actual = report(
        "deal_facet_counts",
        deals=[
            deal(0),
            *[deal(1, final_score=10.0)] * 2,
            deal(2),
            deal(3, city_name=None, final_score=20.0),
        ],
        place_responses=[make_ratings_response((4.5, 1))],
        restaurants=[dict(brand_id=7, brand="好鍋")],
        model_replies=[model_reply(7, 1)],
    )
    expected_by_city = {
        "all": (3, 1, 1, 4.5, 15),
        "taipei": (2, 1, 1, 4.5, 10),
        "unknown": (1, 1, 0, None, 20),
    }
    assert actual == [
        (city, cuisine, promo, *metrics)
        for city, metrics in expected_by_city.items()
        for cuisine in ("all", "日式")
        for promo in ("all", "免費贈送")
    ]


def test_place_rating_trends(report):
    responses = [
        make_ratings_response((1.0, 1), lookup_id=-2),
        *[make_ratings_response((4.3, 20), (2.0, 2), lookup_id=-1)] * 2,
        make_ratings_response((None, 99), requested_at=timestamp_at(days=31)),
        make_ratings_response((4.1, 15), requested_at=timestamp_at(days=61)),
        make_ratings_response((4.1, None), requested_at=timestamp_at(days=92)),
    ]
    assert report("place_rating_trends", place_responses=responses) == [
        ("p", date(2025, 3, 1), 4.3, 20, None, None),
        ("p", date(2025, 5, 1), 4.1, 15, -0.2, -5),
        ("p", date(2025, 6, 1), 4.1, None, 0, None),
    ]


def make_labelling_tables() -> dict[str, list[dict]]:
    """Build input tables covering each labelling outcome.

    Restaurants 1 to 4 have valid labels, 5 an invalid reply, 6 a permanent error,
    7 a transient error and 8 no model call.
    """

    def make_reply(brand_id: int, pass_no: int, cuisine: str, *formats: str) -> dict:
        labels = dict(
            cuisine_category=cuisine, restaurant_category=formats, promo_type="免費贈送"
        )
        return model_reply(
            brand_id, pass_no, body=json.dumps({**labels, "description": ""})
        )

    labels = (
        "不限制:cuisine 日式:cuisine 火鍋:format 甜點:format 免費贈送:promo".split()
    )
    descriptions = [
        "昆布湯，昆布湯，小火鍋",
        "昆布湯，小火鍋",
        "昆布湯，小火鍋，甜點",
        "昆布湯",
        *[None] * 4,
    ]
    return dict(
        label_vocabulary=[
            dict(
                label=label,
                dimension=dimension,
                label_ord=n,
                terms=[label] if n else [],
            )
            for n, (label, dimension) in enumerate(entry.split(":") for entry in labels)
        ],
        restaurants=[
            dict(brand_id=n, description=text) for n, text in enumerate(descriptions, 1)
        ],
        model_replies=[
            *[make_reply(1, 1, "不限制")] * 2,
            make_reply(1, 3, "日式", "甜點", "火鍋", "火鍋"),
            make_reply(2, 1, "日式", "火鍋", "甜點"),
            make_reply(2, 3, "日式", "甜點", "火鍋"),
            make_reply(3, 1, "不限制", "火鍋"),
            make_reply(4, 1, "不限制"),
            make_reply(5, 1, "unheard of"),
            model_reply(6, 1, error_text="400"),
            model_reply(7, 1, error_text="429"),
            make_reply(99, 2, "日式"),
        ],
    )


def test_label_progress(report):
    assert report("label_progress", **make_labelling_tables()) == [
        (1, 8, 4, 1, 1, 1, 1, 50),
        (2, 8, 0, 0, 0, 0, 8, 0),
        (3, 8, 2, 0, 0, 0, 6, 25),
    ]


def test_label_changes_ignore_order_and_duplicates(report):
    assert report("label_changes", **make_labelling_tables()) == [
        (1, 3, 1, ["日式", "火鍋", "甜點"], ["不限制"])
    ]


def test_format_pairs(report):
    assert report("format_pairs", **make_labelling_tables()) == [
        ("火鍋", "甜點", 2, 3, 2, pytest.approx(4 / 3))
    ]


def test_label_agreement(report):
    assert report("label_agreement", **make_labelling_tables()) == [
        ("不限制", "cuisine", 2, 0, 2, 0.5, 1),
        ("免費贈送", "promo", 0, 4, 0, None, 0),
        ("日式", "cuisine", 0, 2, 0, None, 0),
        ("火鍋", "format", 3, 0, 0, 1, 1),
        ("甜點", "format", 0, 2, 1, 0, 0),
    ]


def test_suggested_terms_are_predictive_and_not_in_vocabulary(report):
    assert report("suggest_label_terms", **make_labelling_tables()) == [
        ("免費贈送", 1, "昆布湯", 4, 4),
        ("免費贈送", 2, "小火鍋", 3, 3),
        ("火鍋", 1, "昆布湯", 3, 4),
    ]

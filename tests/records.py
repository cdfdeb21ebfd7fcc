"""Factories for input log records, with defaults for fields a test does not set.

All shops, pages and model replies built here are synthetic test data.
"""

from __future__ import annotations

import itertools
import json

from perkmill.settings import City
from tests.support import timestamp_at

TAIPEI = City("taipei", "台北", 2)

_ids = itertools.count(1)


def blog_url(name: str) -> str:
    return f"https://{name}.blognest.example/"


def search_response(query_ord: int, links: str, **changes) -> dict:
    """Build a search response with one blog link per letter; 'x' produces a link to another site."""
    items = [
        {"link": "https://x.example/" if name == "x" else blog_url(name)}
        for name in links
    ]
    page = dict(run_id=1, city_key="taipei", query_ord=query_ord, page_no=1, attempt=1)
    metadata = dict(
        response_id=next(_ids), requested_at=timestamp_at(), http_status=200
    )
    return {**page, **metadata, "body": json.dumps({"items": items}), **changes}


def page_fetch(name: str, title: str, text: str = "", **changes) -> dict:
    metadata = dict(
        fetch_id=next(_ids),
        url=blog_url(name),
        fetched_at=timestamp_at(),
        http_status=200,
    )
    return {**metadata, "html": f"<title>{title}</title>{text}", **changes}


def deal(deal_id: int, **changes) -> dict:
    return {
        "id": deal_id,
        "brand": "好鍋",
        "city_name": "台北",
        "loaded_at": timestamp_at(),
        **changes,
    }


def place_response(*addresses: str, **changes) -> dict:
    """Build a place lookup response that uses each address as its place ID."""
    places = [{"id": address, "formattedAddress": address} for address in addresses]
    metadata = dict(
        lookup_id=next(_ids),
        place_query="好鍋 台北",
        requested_at=timestamp_at(),
        http_status=200,
    )
    return {**metadata, "body": json.dumps({"places": places}), **changes}


def model_reply(brand_id: int, pass_no: int, cuisine: str = "日式", **changes) -> dict:
    payload = dict(
        cuisine_category=cuisine,
        restaurant_category=[],
        promo_type="免費贈送",
        description="",
    )
    metadata = dict(
        reply_id=next(_ids),
        brand_id=brand_id,
        pass_no=pass_no,
        attempt=1,
        replied_at=timestamp_at(),
    )
    return {**metadata, "body": json.dumps(payload), **changes}

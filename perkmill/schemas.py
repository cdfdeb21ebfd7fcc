"""Schemas for the input tables, stored API responses and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Concatenate the base schemas and append the keyword arguments as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


# Input tables

INPUT_SCHEMAS = {
    "cities": build_schema(city_key=STRING, city_name=STRING, city_ord=LONG, quota=INT),
    "search_templates": build_schema(
        query_ord=LONG, is_fallback=BOOLEAN, template=STRING
    ),
    "label_vocabulary": build_schema(
        label=STRING, dimension=STRING, label_ord=LONG, terms=STRING_ARRAY
    ),
    "taxonomy_files": build_schema(file_name=STRING, body=STRING),
    "crawl_runs": build_schema(
        run_id=LONG,
        started_at=TIMESTAMP,
        main_keyword=STRING,
        sub_keywords=STRING_ARRAY,
    ),
    "search_responses": build_schema(
        response_id=LONG,
        run_id=LONG,
        city_key=STRING,
        query_ord=LONG,
        page_no=INT,
        attempt=INT,
        requested_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "page_fetches": build_schema(
        fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT, html=STRING
    ),
    "article_lines": build_schema(file_name=STRING, line_no=LONG, raw_line=STRING),
    "deals": build_schema(
        id=LONG,
        brand=STRING,
        city_name=STRING,
        title=STRING,
        source_url=STRING,
        final_score=DOUBLE,
        category=STRING,
        promo_type=STRING,
        need_member=BOOLEAN,
        only_birthday_month=BOOLEAN,
        expire_date=STRING,
        rule_text=STRING,
        origin=build_schema(published_on=DATE, fetched_at=TIMESTAMP),
        loaded_at=TIMESTAMP,
    ),
    "place_responses": build_schema(
        lookup_id=LONG,
        place_query=STRING,
        requested_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "restaurants": build_schema(
        brand_id=LONG, brand=STRING, title=STRING, description=STRING, promo_type=STRING
    ),
    "model_replies": build_schema(
        reply_id=LONG,
        brand_id=LONG,
        pass_no=INT,
        attempt=INT,
        replied_at=TIMESTAMP,
        error_text=STRING,
        body=STRING,
    ),
}
INPUT_SCHEMAS["offer_fetches"] = INPUT_SCHEMAS["page_fetches"]

# JSON payloads embedded in the input tables

SEARCH_BODY = build_schema(items=ArrayType(build_schema(link=STRING)))

PLACES_BODY = build_schema(
    places=ArrayType(
        build_schema(
            id=STRING,
            formattedAddress=STRING,
            location=build_schema(latitude=DOUBLE, longitude=DOUBLE),
            rating=DOUBLE,
            userRatingCount=LONG,
        )
    )
)

TAXONOMY_BODY = build_schema(
    food_type_groups=ArrayType(
        build_schema(group_name=STRING, tags=STRING_ARRAY, selection_rule=STRING)
    ),
    offer_categories=ArrayType(
        build_schema(key=STRING, label=STRING, examples=STRING_ARRAY)
    ),
)

# Articles

RANKED_ARTICLE = build_schema(
    city_key=STRING,
    city_name=STRING,
    brand=STRING,
    title=STRING,
    promo_type=STRING,
    description=STRING,
    expire_date=STRING,
    source=STRING,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    hot_rank=LONG,
    hot_score=DOUBLE,
    seo_score=DOUBLE,
    final_score=DOUBLE,
)

RULE = build_schema(
    brand=STRING,
    category=STRING,
    promo_type=STRING,
    need_member=BOOLEAN,
    only_birthday_month=BOOLEAN,
    expire_date=STRING,
    rule_text=STRING,
)

ARTICLE = build_schema(
    city_key=STRING,
    city_name=STRING,
    title=STRING,
    description=STRING,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    hot_rank=LONG,
    hot_score=DOUBLE,
    seo_score=DOUBLE,
    final_score=DOUBLE,
    rules=ArrayType(RULE),
)

LOADED_FILE = build_schema(file_name=STRING)
LOADED_ARTICLE = build_schema(ARTICLE, LOADED_FILE, line_no=LONG)
RANKED_RUN = build_schema(run_id=LONG, ranking_no=INT, subfolder=STRING)
REJECTED_LINE = build_schema(
    file_name=STRING, line_no=LONG, reason=STRING, raw_line=STRING
)

LATEST_ARTICLE = build_schema(
    city_key=STRING,
    source_url=STRING,
    title=STRING,
    fetched_at=TIMESTAMP,
    hot_rank=LONG,
    final_score=DOUBLE,
    n_rules=INT,
    file_name=STRING,
    line_no=LONG,
    first_fetched_at=TIMESTAMP,
)

LIVE_RANKING = build_schema(
    run_id=LONG,
    city_key=STRING,
    hot_rank=LONG,
    source_url=STRING,
    title=STRING,
    hot_score=DOUBLE,
    seo_score=DOUBLE,
    final_score=DOUBLE,
)

# Crawl

TITLE_HISTORY = build_schema(
    url=STRING,
    version_no=INT,
    title=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    n_fetches=LONG,
    has_token=BOOLEAN,
)
URL_SKETCH = build_schema(scope=STRING, period=STRING, n_hits=LONG, urls=BinaryType())
QUEUED_URL = build_schema(url=STRING, response_id=LONG, queued_at=TIMESTAMP)
ERROR_WINDOW = build_schema(
    window_start=TIMESTAMP,
    n_calls=LONG,
    n_throttled=LONG,
    n_failed=LONG,
    failure_rate=DOUBLE,
)
THROTTLE_EPISODE = build_schema(
    run_id=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP, n_calls=LONG, max_attempt=INT
)

# Places and deals

PLACE = build_schema(
    place_id=STRING,
    rating=DOUBLE,
    user_ratings_total=LONG,
    formatted_address=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
)
PLACE_COLUMNS = tuple(PLACE.names)
DIRECTORY_ENTRY = build_schema(
    PLACE,
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    lookup_id=LONG,
    candidate_rank=INT,
)
ENRICHED_DEAL = build_schema(INPUT_SCHEMAS["deals"], PLACE, cleaned_at=TIMESTAMP)
FRESH_PLACE = build_schema(
    build_schema(id=LONG, loaded_at=TIMESTAMP, lookup_id=LONG),
    build_schema(place_id=STRING, rating=DOUBLE, formatted_address=STRING),
)

ARTICLE_DEAL = build_schema(
    build_schema(file_name=STRING, line_no=LONG, rule_no=INT, id=LONG, delivery_no=INT),
    build_schema(city_name=STRING, title=STRING, source_url=STRING, final_score=DOUBLE),
    RULE,
)
ENRICHED_ARTICLE_DEAL = build_schema(ARTICLE_DEAL, PLACE, cleaned_at=TIMESTAMP)

STORED_RESTAURANT = build_schema(INPUT_SCHEMAS["restaurants"], is_derived=BOOLEAN)
OFFER = build_schema(
    build_schema(brand_key=STRING, city=STRING, offer_text=STRING),
    build_schema(
        n_deals=LONG, n_posts=LONG, first_seen_at=TIMESTAMP, last_seen_at=TIMESTAMP
    ),
    build_schema(need_member=BOOLEAN, only_birthday_month=BOOLEAN, expire_date=STRING),
)

CATALOG_ENTRY = build_schema(
    id=LONG,
    brand=STRING,
    title=STRING,
    source_url=STRING,
    final_score=DOUBLE,
    city_key=STRING,
    place_id=STRING,
    rating=DOUBLE,
    lat=DOUBLE,
    lng=DOUBLE,
    brand_id=LONG,
    cuisine_category=STRING,
    restaurant_category=STRING_ARRAY,
    promo_type=STRING,
)

# Labels

ANSWER = build_schema(
    cuisine_category=STRING,
    restaurant_category=STRING_ARRAY,
    promo_type=STRING,
    description=STRING,
)
ANSWER_FIELDS = tuple(ANSWER.names)
LABELS = build_schema(build_schema(brand_id=LONG), ANSWER)
INCOMPLETE_LABELS = build_schema(LABELS, reason=STRING)

_CALL = build_schema(brand_id=LONG, pass_no=INT)
PASS_LABELS = build_schema(_CALL, ANSWER)
CURRENT_LABELS = build_schema(_CALL, build_schema(first_pass_no=INT), ANSWER)
ACCEPTED_REPLY = build_schema(PASS_LABELS, reply_id=LONG, length_ok=BOOLEAN)
REJECTED_REPLY = build_schema(
    _CALL, reply_id=LONG, reason=STRING, error_text=STRING, body=STRING
)
MODEL_OUTCOME = build_schema(response=STRING, error_text=STRING, n_attempts=INT)
MODEL_CALL = build_schema(_CALL, MODEL_OUTCOME)

DESCRIPTION = build_schema(
    brand_id=LONG,
    description=STRING,
    is_rewritten=BOOLEAN,
    error_text=STRING,
    length_ok=BOOLEAN,
)
CUE_RULE = build_schema(cue=STRING, label=STRING, confidence=DOUBLE)

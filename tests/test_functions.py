"""Tests for column expressions, using known examples and Python's standard library parsers."""

from __future__ import annotations

import json
import random
import sys
from datetime import date, datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perkmill.functions import json_values, markup, scoring, temporal, terms, text
from perkmill.schemas import ARTICLE, DATE, RULE, SEARCH_BODY, build_schema
from tests.support import timestamp_at, data_folder


def evaluate_column(spark, column, rows: list, schema: str = "value string") -> list:
    """Evaluate a column expression on each row and return the results in order."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return spark.createDataFrame(tuples, schema).select(column).toArrow()[0].to_pylist()


def assert_column_results(
    spark, column, cases: dict, schema: str = "value string"
) -> None:
    assert (
        dict(zip(cases, evaluate_column(spark, column, list(cases), schema))) == cases
    )


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_normalize_text_and_brand_key(spark):
    assert_column_results(
        spark, text.normalize_text("value"), {None: "", "\u3000臺北 市\x85": "台北 市"}
    )
    cases = {None: None, " NULL ": None, "\t": None, "臺CAFÉ ": "台café"}
    assert_column_results(spark, text.brand_key("value"), cases)


def test_place_query(spark):
    cases = {
        ("好鍋", "x", "臺北"): "好鍋 臺北",
        ("Null", "2025台中壽星優惠總整理", "台中"): "2025台中壽星優惠 台中",
        ("", "🎂" * 11, None): "🎂" * 10,
        (" null", "x", ""): "null",
        ("null\n", "x", "台北"): "null\n 台北",
        (None, None, None): "",
    }
    assert_column_results(
        spark, text.place_query("b", "t", "c"), cases, "b string, t string, c string"
    )


def test_city_match(spark):
    cases = {
        ("臺北市中山區", "台北"): True,
        ("台北市信義區基隆路", "基隆"): True,
        ("台北市南港區", "高雄"): False,
        ("台北市", "\u3000"): True,
        ("台北市", ""): False,
        (None, "台北"): False,
        ("台北市", None): False,
    }
    assert_column_results(
        spark, text.city_match("address", "city"), cases, "address string, city string"
    )


def test_score_boundary_values(spark):
    def make_url(length: int, host: str) -> str:
        return f"https://{host}/".ljust(length, "x")

    trusted_host = "blognest.example"
    # (url, text length, title, main keyword, rank) -> [SEO score, hot score, final score]
    cases = {
        (make_url(59, trusted_host), 2501, "", None, 1): [60, 40, 48],
        (make_url(59, trusted_host), 2500, "", "", 2): [52, 39, 44.2],
        (make_url(59, "other"), 1501, "cake", "cake", 5): [52, 36, 42.4],
        (make_url(59, trusted_host), 1500, "", None, 12): [45, 29, 35.4],
        (make_url(59, trusted_host), 801, "甲乙", None, 3): [54.9, 38, 44.76],
        (make_url(60, trusted_host), 800, "", None, 40): [28, 1, 11.8],
        (make_url(60, trusted_host.upper()), 0, "", None, 45): [8, -4, 0.8],
        (make_url(59, trusted_host), 2501, "blog甲乙丙", "blog", 1): [100, 40, 64],
    }
    seo_score = scoring.seo_keyword_score(
        scoring.seo_score("url", "length"),
        scoring.main_keyword_points("url", "title", "keyword"),
        scoring.sub_keyword_hits("title", F.lit(["甲", "甲", "乙", "丙", None])),
    )
    hot_score = scoring.hot_score("rank")
    schema = "url string, length int, title string, keyword string, rank int"
    assert_column_results(
        spark,
        F.array(seo_score, hot_score, scoring.final_score(hot_score, seo_score)),
        cases,
        schema,
    )


class VisibleTextParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.stretches = [""]
        self.feed(html)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.stretches[-1] += data

    def _cut(self, *_):
        self.stretches.append("")

    handle_starttag = handle_endtag = handle_comment = handle_decl = _cut

    def __str__(self):
        return " ".join(filter(None, map(str.strip, self.stretches)))


def test_extract_text_matches_html_parser_on_stored_pages(spark):
    fetches = pq.read_table(f"{data_folder('sf0.01')}/page_fetches.parquet")
    pages = fetches["html"].drop_null().to_pylist()
    assert_column_results(
        spark,
        markup.extract_text("value"),
        {page: str(VisibleTextParser(page)) for page in pages},
    )


def test_extract_title_and_text_edge_cases(spark):
    hidden_titles = "<!--<title>a</title>--><SCRIPT>'<title>b</title>'</script >"
    cases = {
        "": ["", ""],
        hidden_titles + "<TITLE x>&nbsp;c </TITLE>": ["c", "c"],
        "<titles>a</titles><title>1 < 2</title><title>later</title>": [
            "1 < 2",
            "a 1 < 2 later",
        ],
        "&amp;lt; &#38;gt; &copy;": ["", "&lt; &gt; &copy;"],
        "&#x1F382;&#xFEFF;&#0;&#xD800;": ["", "🎂\ufeff\ufffd\ufffd"],
        "a<b>&#32;</b>\n b  c<script>never closed <p>x": ["", "a b  c"],
        "<p>x" * 50_000 + "<title>deep</title>": ["deep", "x " * 50_000 + "deep"],
    }
    assert_column_results(
        spark,
        F.array(markup.extract_title("value"), markup.extract_text("value")),
        cases,
    )


def test_extract_links(spark):
    cases = {
        '<A class=x HREF = "a?b&amp;c"><a href="d"><a\nhref="d">': ["a?b&c", "d"],
        """<a data-href="a"><a href='b'><abbr href="c"><a title=' href="d"' href="e">""": [
            "e"
        ],
        '<!-- <a href="a"> --><style><a href="b"></style>': [],
    }
    assert_column_results(spark, markup.extract_links("value"), cases)


def test_clean_text(spark):
    # The garbled characters are synthetic test data.
    cases = {
        None: "",
        "<p>好\ufffd吃\u200b</p>&nbsp;\x00 \n<3 &lt;b&gt;&amp;lt;\ue000": "好吃 <3 <b>&lt;",
    }
    assert_column_results(spark, markup.clean_text("value"), cases)


def generate_mutated_json(count: int) -> list[str]:
    """Generate synthetic inputs from a valid JSON object by deletion, insertion and truncation."""
    rng = random.Random(7)
    source = (
        '{"items": [{"link": "a\\n"}, null, {}], "n": -1.5e3, "t": [true, "\\u4e2d"]}'
    )
    samples = []
    for _ in range(count):
        chars = list(source)
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(chars) + 1)
            stop = start + rng.choice([0, 1, 1, 9, 99])
            chars[start:stop] = rng.choice(["", *"{}[],:\"' 0x\\"])
        samples.append("".join(chars))
    trailing_content_samples = ["{} {}", "{},{}", '{}, "x": 1', "{}]", "{}]}"]
    return [*samples, *trailing_content_samples, "[{}]", "null", "", '{"_seal": []}']


@pytest.mark.parametrize("schema", [SEARCH_BODY, json_values.variant_schema(["items"])])
def test_parse_object_accepts_only_valid_json_objects(spark, schema):
    def is_json_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    cases = {
        candidate: is_json_object(candidate)
        for candidate in generate_mutated_json(3000)
    }
    assert_column_results(
        spark, json_values.parse_object("value", schema).isNotNull(), cases
    )


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "title",
            {'"5"': "5", "5": None, "true": None, "[]": None, '"\\ud83c\\udf82"': "🎂"},
        ),
        ("hot_rank", {"7": 7, '"-7"': -7, "1.7": None, "true": None, str(2**63): None}),
        ("hot_rank", {str(2**63 - 1): 2**63 - 1, '"7 "': None, '""': None}),
        ("hot_rank", {"3.0": 3, "1e2": None, '"3.0"': None}),
        (
            "seo_score",
            {
                "100.0": 100,
                '"1e2"': 100,
                "0.00000001": 1e-8,
                '"NaN"': None,
                "[1]": None,
            },
        ),
        (
            "seo_score",
            {"0.30000000000000004": 0.1 + 0.2, "1.5e300": 1.5e300, "false": None},
        ),
        (
            "fetched_at",
            {
                '"2025-03-01T08:00:00.000001+08:00"': timestamp_at(microseconds=1),
                '"2025-03-01T00:05Z"': timestamp_at(minutes=5),
                '"2025-03-01T00:00:00"': None,
                '"2025-02-30T00:00:00Z"': None,
                "1740787200": None,
            },
        ),
    ],
)
def test_conform_schema_nulls_incompatible_scalars(spark, field, cases):
    json_cases = {
        f'{{"{field}": {raw}, "{field.upper()}": 1}}': value
        for raw, value in cases.items()
    }
    assert_column_results(
        spark, json_values.conform_schema("value", ARTICLE)[field], json_cases
    )


def test_conform_schema_drops_non_object_rules(spark):
    null_rule = dict.fromkeys(RULE.names)
    cases = {
        **dict.fromkeys(
            ["null", "[]", '"x"', "7", '{"brand": "a"}', '[[{"brand": "a"}]]'], []
        ),
        '[{"brand": "a", "extra": 1}, "junk", 3, null, {}]': [
            {**null_rule, "brand": "a"},
            null_rule,
        ],
        '[{"need_member": false}]': [{**null_rule, "need_member": False}],
        '[{"need_member": "true", "only_birthday_month": 1}]': [null_rule],
    }
    json_cases = {
        "{}": [],
        **{f'{{"rules": {raw}}}': rules for raw, rules in cases.items()},
    }
    assert_column_results(
        spark, json_values.conform_schema("value", ARTICLE)["rules"], json_cases
    )


def test_conform_schema_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        json_values.conform_schema("value", build_schema(day=DATE))


def test_parse_date(spark):
    cases = {
        **dict.fromkeys(
            ["2025-03-09", "2025/3/9", "\u30002025年3月09日 "], date(2025, 3, 9)
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "2025-02-29",
                "114/03/09",
                "2025-3/9",
                "２０２５-3-9",
                "2025年3月9",
            ]
        ),
    }
    assert_column_results(spark, temporal.parse_date("value"), cases)


def test_formats_nested_temporals_as_iso(spark):
    # 02:30 on this date falls in the session time zone's DST gap.
    dst_gap_timestamp = timestamp_at(days=8, hours=2.5)
    schema = "value struct<a: array<timestamp>, m: map<date, timestamp_ntz>, s: struct<d: date>>"
    timestamps = [
        dst_gap_timestamp,
        timestamp_at(microseconds=7000),
        timestamp_at(days=-30_000, microseconds=1),
        None,
    ]
    nested = timestamps, {date(2024, 2, 29): datetime(2025, 1, 1)}, None
    df = spark.createDataFrame([(nested,)], schema)
    converted = temporal.format_temporals_as_iso(
        F.col("value"), df.schema["value"].dataType
    )
    assert df.select(converted).first()[0].asDict() == {
        "a": [ts and ts.isoformat() for ts in timestamps],
        "m": {"2024-02-29": "2025-01-01T00:00:00"},
        "s": None,
    }


def test_utc_date_handles_pre_epoch_timestamps(spark):
    timestamps = [
        timestamp_at(),
        timestamp_at(microseconds=-1),
        timestamp_at(days=-30_000, hours=1),
    ]
    assert_column_results(
        spark,
        temporal.utc_date("value"),
        {ts: ts.date() for ts in timestamps},
        "value timestamp",
    )


def test_term_matches_equal_naive_substring_search(spark):
    rng = random.Random(3)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("aB鍋🎂.(\\ $", k=rng.randint(1, max_length)))

    lexicon = {f"label{n}": [random_word(3) for _ in range(n)] for n in range(9)}
    rows = [(random_word(12), rng.choice([None, random_word(4)])) for _ in range(300)]

    def reference_matches(fields: tuple) -> list[dict]:
        scores = {
            label: len(
                {
                    w.lower()
                    for w in words
                    for f in fields
                    if w.lower() in (f or "").lower()
                }
            )
            for label, words in lexicon.items()
        }
        return [
            {"label": label, "score": score} for label, score in scores.items() if score
        ]

    actual = evaluate_column(
        spark, terms.term_matches(["a", "b"], lexicon), rows, "a string, b string"
    )
    assert actual == [reference_matches(row) for row in rows]
    assert evaluate_column(
        spark, terms.best_label(terms.term_matches(["value"], {})), ["x"]
    ) == [None]

"""Tests for extracting offers from posts. The inline shops and offers are synthetic."""

from __future__ import annotations

import html
import re
import time
import unicodedata
from datetime import date

import pytest

from perkmill.functions import markup
from perkmill.plans import offers
from perkmill.plans.pages import get_latest_downloads
from perkmill.settings import DEFAULT_VOCABULARY
from perkmill.sources.dataset import Dataset
from tests.records import page_fetch
from tests.support import data_folder, make_input_df, values

FIELDS = "brand", "need_member", "only_birthday_month", "expire_date"


def extract_offer_rows(spark, *pages: str) -> list[list[tuple]]:
    rows = [
        page_fetch("", "", text, url=str(index)) for index, text in enumerate(pages)
    ]
    extracted = offers.extract_offers(
        make_input_df(spark, "page_fetches", rows), DEFAULT_VOCABULARY
    )
    extracted = values(extracted, "url", "rule_no", *FIELDS, "promo_type")
    return [
        [row[2:] for row in extracted if row[0] == str(index)]
        for index in range(len(pages))
    ]


def test_extracts_offers_with_conditions(spark):
    text = (
        "<p>地址：台北市。今天天氣好，朋友說：走吧！<b>山海火鍋</b>：會員當月壽星免費贈送肉盤，"
        "2025/1/1至2025年6月30日。小店：免入會，全年九折。小店：免入會，全年九折。<p>第2次補記：又去了。"
    )
    downloads_df = make_input_df(
        spark, "page_fetches", [page_fetch("a", "", text), page_fetch("b", "")]
    )
    offers_df = offers.extract_offers(downloads_df, DEFAULT_VOCABULARY)
    assert values(offers_df.drop("url", "rule_text")) == [
        (1, "山海火鍋", "火鍋", "免費贈送", True, True, "2025-06-30"),
        (2, "小店", None, None, False, False, None),
    ]


def test_parses_conditions_from_full_offer_text(spark):
    cases = {
        "店：壽星<b>五折</b>，限會員，至2025/6/30": (
            "店",
            True,
            None,
            "2025-06-30",
            "帳單折扣",
        ),
        "店：壽星送肉盤。限會員。期限：2025/6/30。": (
            "店",
            True,
            None,
            "2025-06-30",
            None,
        ),
        "店：壽星送肉盤，2025/1/1～2025/6/30": ("店", None, None, "2025-06-30", None),
        "店：非會員不適用，非生日月不適用": ("店", True, True, None, None),
        "店：非會員也適用，非生日月也適用～2025/3/29起實施": (
            "店",
            False,
            False,
            None,
            None,
        ),
        "店：招待甜點，我們在2025/4/9到訪，趁著生日月去的": (
            "店",
            None,
            None,
            None,
            "免費贈送",
        ),
        "<a>小</a>店 ：&nbsp;送湯，\n有效到民國１１４年<B>6月30日": (
            "小店",
            None,
            None,
            "2025-06-30",
            None,
        ),
        "店：送湯，2025.6.30前有效": ("店", None, None, "2025-06-30", None),
        "店：送湯，至2025/2/30止<br>限會員": ("店", None, None, None, None),
        f"{'長' * 300}：{'好吃。' * 9000}送湯，限生日當月": (
            "長" * 300,
            None,
            True,
            None,
            None,
        ),
    }
    assert extract_offer_rows(spark, *cases) == [[offer] for offer in cases.values()]


def test_ignores_non_offer_text_with_colons(spark):
    pages = [
        "朋友說：走吧！",
        "小美：走吧！<p>壽星五折",
        "小提醒：有些店限會員。",
        "營業時間：11:00～21:00",
        "：壽星五折",
        "<!-- <p>店：壽星五折 --><script>'<p>店：壽星五折'</script>",
    ]
    assert extract_offer_rows(spark, *pages) == [[]] * len(pages)


def reference_offers(page: str) -> set[tuple]:
    """Extract a sample page's expected offers using the dataset's fixed phrases and headings."""

    def parse_condition(
        text: str, required_pattern: str, waived_pattern: str
    ) -> bool | None:
        return (
            False
            if re.search(waived_pattern, text)
            else bool(re.search(required_pattern, text)) or None
        )

    visible_html = re.sub("(?is)<!--.*?-->|<script.*?</script>", "", page)
    extracted = set()
    for block in re.split(
        r"(?i)</?(?:p|li|br|div|h1|title|article|footer)\b[^>]*>", visible_html
    ):
        name, _, text = html.unescape(re.sub("<[^>]*>", "", block)).partition("：")
        if text.strip() and not re.search(
            "地址|時間|日期|心得|提醒|朋友說|留言|補記|錯誤", name
        ):
            text = unicodedata.normalize("NFKC", text)
            match = re.search(
                r"(?:至|期限:|有效到|活動期間[^~]*~)(民國)?(\d+)\D(\d+)\D(\d+)", text
            )
            expire_date = match and str(
                date(
                    int(match[2]) + 1911 * bool(match[1]), int(match[3]), int(match[4])
                )
            )
            need_member = parse_condition(
                text, "會員", "不限會員|無需加入會員|免會員|非會員也適用"
            )
            extracted.add((" ".join(name.split()), need_member, expire_date))
    return extracted


@pytest.mark.parametrize("log", ["page_fetches", "offer_fetches"])
def test_precision_and_recall_on_sample_posts(spark, log):
    dataset = Dataset(spark, data_folder("sf0.01"))
    downloads_df = get_latest_downloads(dataset.read(log))
    actual = offers.extract_offers(downloads_df, dataset.vocabulary)
    actual = set(values(actual, "url", "brand", "need_member", "expire_date"))
    pages = values(downloads_df, "url", "html")
    expected = {
        (url, *offer) for url, page in pages for offer in reference_offers(page)
    }
    assert len(actual & expected) == len(actual) == len(expected) > 500


def test_unclosed_tags_are_parsed_quickly_without_truncation(spark):
    unclosed_tags = "<a <title </title &amp;" * 5000
    page_df = spark.createDataFrame([(f"<title>0</title>{unclosed_tags}",)], "p string")
    extractors = (
        markup.extract_title,
        markup.extract_text,
        markup.extract_blocks,
        markup.clean_text,
    )
    extracted_df = page_df.select(
        *(extract("p") for extract in extractors), markup.extract_links("p")
    )
    start_time = time.perf_counter()
    text = unclosed_tags.replace("&amp;", "&")
    assert tuple(extracted_df.first()) == (
        "0",
        f"0 {text}",
        f"0\n{text}",
        f"0 {text}",
        [],
    )
    assert time.perf_counter() - start_time < 5

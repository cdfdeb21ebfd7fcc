"""Extract offers from post text, in the format of the article schema's ``rules``.

Offers are written as "shop：benefit, conditions and dates". An offer starts at a sentence that opens
with a name and a colon, provided the name is not a heading and a benefit or condition follows.
It ends at the next such sentence or at the end of its paragraph, list item or line. Conditions are
then parsed by keyword matching; any that the text does not state are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import evaluate_once
from perkmill.functions.markup import extract_blocks
from perkmill.functions.terms import best_label, term_matches
from perkmill.settings import FORMAT, PROMO, Vocabulary

# Suffixes that mark a heading or quoted speech rather than a shop name, e.g. "address" or "says".
HEADING_PATTERN = (
    "地址|電話|時間|日期|期限|期間|價位|價格|交通|網址|官網|備註|注意|事項|提醒|心得|補記|更新|"
    "作者|來源|條件|內容|說明|方式|優惠|留言|回覆|表示|說|問"
)
# Keywords that indicate a benefit: birthday guests, gifts, discounts, points, games and amounts.
BENEFIT_PATTERN = (
    "壽星|慶生|優惠|免費|免收|招待|送|贈|兌換|折|少算|少收|點數|回饋|紅利|抽獎|贏|"
    "[0-9０-９][份元點枚倍%]"
)

# (required, waived) patterns per condition. Waivers take precedence as they contain the same words.
MEMBERSHIP_PATTERNS = (
    "會員|會籍|入會",
    "(?:免|不需|不用|不必|無須|無需|不限)(?:加入)?(?:會員|入會)|非會員[也亦皆都可]",
)
BIRTHDAY_MONTH_PATTERNS = (
    "當月壽星|壽星當月|限當月|(?<!趁著)生日(?:當?月|當[天日週])|當[天日週]壽星",
    "不限(?:生日)?(?:當?月)|非生日當?月份?[也亦皆都可]|全年|整年",
)

# A date with a Gregorian year or an ROC calendar (民國) year, where 1912 is year 1.
_DATE_PATTERN = r"(?:民國 ?\d{2,3}|\d{4}) ?[-/.年] ?\d\d? ?[-/.月] ?\d\d?+(?: ?日)?+"
_ROC_YEAR_OFFSET = 1911
# The expiry date follows "until" or "deadline", ends a date range, or precedes "at the latest".
_EXPIRY_PATTERN = (
    rf"(?:(?:至|到|(?:期限|截止|到期)日?期? ?[：:]?|[\d日] ?[～~–]) ?|(?<!\d)(?={_DATE_PATTERN} ?(?:[為截]?止|前)))"
    rf"({_DATE_PATTERN})(?! ?起)"
)

_SENTENCE_TERMINATORS = "。！？～"


def extract_offers(downloads: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct offer on each page, numbered by ``rule_no`` in document order.

    ``category`` is the dining format mentioned in the shop name or offer text, if any.
    """
    start_pattern = _offer_start_pattern(vocabulary)
    segments = F.split(
        extract_blocks("html"),
        f"\n|(?<=[{_SENTENCE_TERMINATORS}]) ?(?={start_pattern})",
    )

    def parse_offer(text: Column) -> Column:
        brand, rule_text = (F.trim(F.split(text, "：", 2)[i]) for i in (0, 1))
        return F.struct(brand.alias("brand"), rule_text.alias("rule_text"))

    def match_label(dimension: str, *columns: str) -> Column:
        return evaluate_once(
            term_matches(columns, vocabulary.terms(dimension)), best_label
        )

    offers = F.transform(
        F.filter(segments, lambda text: text.rlike(rf"\A{start_pattern}")), parse_offer
    )
    return (
        downloads.select(
            "url", F.posexplode(F.array_distinct(offers)).alias("index", "offer")
        )
        .select("url", "index", "offer.*")
        .select(
            "url",
            (F.col("index") + 1).alias("rule_no"),
            "brand",
            match_label(FORMAT, "brand", "rule_text").alias("category"),
            match_label(PROMO, "rule_text").alias("promo_type"),
            _parse_condition_flag(*MEMBERSHIP_PATTERNS).alias("need_member"),
            _parse_condition_flag(*BIRTHDAY_MONTH_PATTERNS).alias(
                "only_birthday_month"
            ),
            _parse_expiry_date().cast("string").alias("expire_date"),
            "rule_text",
        )
    )


def _offer_start_pattern(vocabulary: Vocabulary) -> str:
    """Build a regex for a shop name of any length, a colon, and a keyword before the next colon."""
    terms = [
        rf"\Q{term}\E"
        for terms in vocabulary.terms(PROMO).values()
        for term in terms
        if term
    ]
    keyword_pattern = "|".join(
        [BENEFIT_PATTERN, *MEMBERSHIP_PATTERNS, *BIRTHDAY_MONTH_PATTERNS, *terms]
    )
    return f"[^\n{_SENTENCE_TERMINATORS}，；：]++(?<!(?:{HEADING_PATTERN}) ?)：[^\n：]*?(?:{keyword_pattern})"


def _parse_condition_flag(required_pattern: str, waived_pattern: str) -> Column:
    text = F.col("rule_text")
    return F.when(text.rlike(waived_pattern), False).when(
        text.rlike(required_pattern), True
    )


def _parse_expiry_date() -> Column:
    """Parse the last expiry date in the offer text, returning null if it is missing or invalid."""

    def build_date(parts: Column) -> Column:
        year, month, day = (parts[i].cast("int") for i in range(3))
        year = F.when(year < 1000, year + _ROC_YEAR_OFFSET).otherwise(year)
        return F.concat_ws("-", year, month, day).try_cast("date")

    text = F.translate("rule_text", "０１２３４５６７８９／．－", "0123456789/.-")
    date_text = F.try_element_at(
        F.regexp_extract_all(text, F.lit(_EXPIRY_PATTERN), 1), F.lit(-1)
    )
    return evaluate_once(F.regexp_extract_all(date_text, F.lit(r"\d+"), 0), build_date)

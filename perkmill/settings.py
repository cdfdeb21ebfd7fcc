"""Job configuration: cities, search templates, scoring rules, labels and retry policy."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

CUISINE = "cuisine"
FORMAT = "format"
PROMO = "promo"

# Fallback cuisine ("unrestricted"), used when no other cuisine applies.
DEFAULT_CUISINE = "不限制"


class City(NamedTuple):
    """A city to crawl and its article quota per run."""

    city_key: str
    city_name: str
    quota: int


class SearchTemplate(NamedTuple):
    """A search query template with a ``{city}`` placeholder, which fallback templates omit."""

    query_ord: int
    is_fallback: bool
    template: str


class Label(NamedTuple):
    """A label with its dimension, match terms and, if it is ambiguous, a definition."""

    label: str
    dimension: str
    terms: tuple[str, ...] = ()
    meaning: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """The allowed labels. Their order is used to break ties and sort label lists."""

    labels: tuple[Label, ...]

    def names(self, dimension: str | None = None) -> list[str]:
        return list(self.terms(dimension))

    def terms(self, dimension: str | None = None) -> dict[str, tuple[str, ...]]:
        return {
            entry.label: entry.terms
            for entry in self.labels
            if dimension in (None, entry.dimension)
        }


@dataclass(frozen=True)
class RankingRules:
    """Rules for selecting articles from search hits and scoring them."""

    domain: str = "blognest.example"
    title_token: str = "2025"
    max_pages: int = 3
    page_size: int = 10
    candidates_per_slot: int = 3
    trusted_domains: tuple[str, ...] = (
        "blognest.example",
        "inkloft.example",
        "postpond.example",
        "wordbarn.example",
    )
    top_hot_score: int = 40
    hot_weight: float = 0.6
    seo_weight: float = 0.4
    source_tag: str = "blog_crawler"


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for transient model errors, with exponential backoff.

    The delay doubles after each attempt. If ``max_attempts`` is unset, a row is retried until it
    gets a response or fails with a non-retryable error.
    """

    # Substrings that identify transient errors: rate limits and temporary server failures.
    markers: tuple[str, ...] = (
        "429",
        "500",
        "503",
        "504",
        "Resource exhausted",
        "Service Unavailable",
    )
    first_wait_seconds: float = 2
    longest_wait_seconds: float = 60
    jitter_seconds: float = 0
    max_attempts: int | None = None


DEFAULT_RULES = RankingRules()
DEFAULT_RETRIES = RetryPolicy()

# Taiwan's municipalities, main-island counties and outlying islands, in crawl order.
DEFAULT_CITIES = (
    City("taipei", "台北", 40),
    City("newtaipei", "新北", 40),
    City("taoyuan", "桃園", 40),
    City("taichung", "台中", 40),
    City("tainan", "台南", 40),
    City("kaohsiung", "高雄", 40),
    City("keelung", "基隆", 12),
    City("hsinchu", "新竹", 12),
    City("miaoli", "苗栗", 12),
    City("changhua", "彰化", 12),
    City("nantou", "南投", 12),
    City("yunlin", "雲林", 12),
    City("chiayi", "嘉義", 12),
    City("pingtung", "屏東", 12),
    City("yilan", "宜蘭", 12),
    City("hualien", "花蓮", 12),
    City("taitung", "台東", 12),
    City("penghu", "澎湖", 4),
    City("kinmen", "金門", 4),
    City("lienchiang", "連江", 4),
)

# Search phrases for birthday deals, in order of use.
SEARCH_PHRASES = (
    "{city} 壽星優惠",
    "{city} 生日優惠",
    "{city} 壽星 免費",
    "{city} 生日 免費",
    "壽星優惠",
    "生日優惠",
    "{year} 壽星優惠",
    "{year} 生日優惠",
)

# Allowed restaurant labels: cuisines, dining formats and promotion types.
LABEL_NAMES = {
    CUISINE: (
        "不限制",
        "中式",
        "台式",
        "港式",
        "日式",
        "韓式",
        "泰式",
        "越式",
        "東南亞",
        "義式",
        "法式",
        "美式",
        "歐式",
        "墨西哥",
        "素食",
    ),
    FORMAT: (
        "火鍋",
        "牛排",
        "烤肉",
        "鐵板燒",
        "吃到飽",
        "自助餐",
        "速食",
        "簡餐",
        "早午餐",
        "輕食",
        "壽司",
        "生魚片",
        "串燒",
        "下午茶",
        "甜點",
        "烘焙",
        "咖啡館",
        "飲品",
        "酒吧",
        "餐酒館",
        "景觀餐廳",
        "合菜",
        "特色餐廳",
        "飯店餐廳",
        "咖哩",
    ),
    PROMO: (
        "免費贈送",
        "同行優惠",
        "帳單折扣",
        "服務優惠",
        "活動優惠",
        "贈送點數",
        "買幾送幾",
    ),
}

# Match terms for each label, in addition to the label's own name.
LABEL_TERMS = {
    "火鍋": "鍋物",
    "牛排": "排餐",
    "簡餐": "定食 丼飯",
    "合菜": "熱炒 桌菜",
    "飯店餐廳": "大飯店",
    "免費贈送": "招待 贈送 送蛋糕 送甜點",
    "同行優惠": "同行 第二位",
    "帳單折扣": "折扣 折抵 現折 五折 85折",
    "服務優惠": "服務費 包廂 停車",
    "活動優惠": "抽獎 轉盤 打卡",
    "贈送點數": "點數 集點",
    "買幾送幾": "買一送一 買二送一",
}

# Definitions of easily confused dining formats, included in the model prompt.
LABEL_MEANINGS = {
    "簡餐": "every guest gets a complete tray or bowl of their own",
    "合菜": "the table orders several dishes and shares them",
    "特色餐廳": "the shop is built around one signature dish, and no other format fits",
    "飯店餐廳": "the restaurant or buffet belongs to a hotel",
}


def _build_default_label(name: str, dimension: str) -> Label:
    terms = (
        () if name == DEFAULT_CUISINE else (name, *LABEL_TERMS.get(name, "").split())
    )
    return Label(name, dimension, terms, LABEL_MEANINGS.get(name, ""))


DEFAULT_VOCABULARY = Vocabulary(
    tuple(
        _build_default_label(name, dimension)
        for dimension, names in LABEL_NAMES.items()
        for name in names
    )
)


def build_default_templates(
    rules: RankingRules = DEFAULT_RULES,
) -> tuple[SearchTemplate, ...]:
    """Build the default search templates, restricted to the blog domain."""
    return tuple(
        SearchTemplate(
            query_ord,
            "{city}" not in phrase,
            phrase.replace("{year}", rules.title_token) + f" site:{rules.domain}",
        )
        for query_ord, phrase in enumerate(SEARCH_PHRASES)
    )

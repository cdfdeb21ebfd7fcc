"""A small synthetic test dataset with ties, nulls, duplicate rows and malformed text.

Values are drawn from short lists, so keys collide far more often than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import date

from perkmill.schemas import INPUT_SCHEMAS
from tests.support import timestamp_at

CITIES = [
    ("taipei", "台北", 0, 3),
    ("keelung", "基隆", 1, 2),
    ("taitung", "台東", 2, 1),
]
TEMPLATES = [
    (0, False, "{city} 壽星 {city}"),
    (1, False, "{city} 生日"),
    (2, True, "壽星 {city} %s"),
]
VOCABULARY = [
    ("不限制", "cuisine", 0, []),
    ("日式", "cuisine", 1, ["日式", "拉麵", "拉麵店"]),
    ("台式", "cuisine", 2, ["台式", "滷肉飯"]),
    ("火鍋", "format", 3, ["火鍋", "鍋"]),
    ("烤肉", "format", 4, ["BBQ", "燒肉"]),
    ("咖啡館", "format", 5, ["Café", "a.b"]),
    ("免費贈送", "promo", 6, ["招待", "致贈"]),
    ("帳單折扣", "promo", 7, ["現折", "打折"]),
]
URLS = [f"https://u{n}.blognest.example/{'p' * (3 * n)}" for n in range(14)] + [
    "https://x.BLOGNEST.EXAMPLE/a",
    "https://other.example:80/?to=blognest.example&n=1",
    "https://inkloft.example#Birthday",
    "blognest.example",
    "",
]
BRANDS = [
    *(
        None,
        "",
        "Null",
        " null ",
        "\u3000",
        "好",
        "好鍋",
        " 好鍋\u3000",
        "好鍋子",
        "好鍋子本店",
    ),
    *(
        "臺灣茶",
        "台灣茶",
        "Café 🎂",
        "CAFÉ 🎂",
        "CAFÉ 🎂!",
        "aa",
        "aaa",
        "山海樓",
        "山海",
    ),
]
CITY_NAMES = [
    None,
    "",
    "\u3000",
    "台北",
    "臺北",
    " 台北 ",
    "台北市",
    "基隆",
    "台東縣",
    "市",
]
ADDRESSES = [
    None,
    "",
    " ",
    "臺北市基隆路",
    "基隆市台北街",
    "台東縣台北市路",
    "台北基隆",
    "無名路",
]
TITLES = [
    None,
    "",
    "2025 Birthday 壽星",
    "２０２５",
    "🎂🎂🎂2025台北壽星優惠總整理",
    " 舊 2024 ",
]
WORDS = [
    *(
        "拉麵店",
        "日式",
        "滷肉飯",
        "火鍋",
        "bbq",
        "CAFÉ",
        "a.b",
        "axb",
        "招待",
        "現折",
        "打折",
        "今天很好吃",
    ),
    *("<b>", "</P >", "<3", "&amp;lt;", "&nbsp;"),
    *("\ufffd", "\u200b", "\x00", "\ue000", "\n", " ", "🎂"),
]
EXPIRIES = [
    *(None, "", "長期", "2025-02-30"),
    *("2025/6/1", " 2025年12月31日\u3000", "2024-01-01", "2025-7/1"),
]
ERRORS = [
    "429 busy",
    "closed after 15004 bytes",
    "service unavailable",
    "Resource exhausted",
    "",
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"x"',
    "{'a': 1}",
    '{"a": 1} x',
    "{},{}",
    '{"a": [1',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    rows_by_table = {
        "cities": CITIES,
        "search_templates": TEMPLATES,
        "label_vocabulary": VOCABULARY,
        "taxonomy_files": _build_taxonomy_files(),
        "crawl_runs": [
            (5, timestamp_at(days=60), "BIRTHDAY", ["壽星", "壽星", None, "", "2025"]),
            (2, timestamp_at(days=60), "", None),
            (3, timestamp_at(days=125), None, []),
            (8, timestamp_at(days=100), "壽星", ["birthday"]),
            (1 << 40, timestamp_at(days=200), "u1", ["x"]),
        ],
        "search_responses": generator.log(500, generator.search_response),
        "page_fetches": generator.log(70, generator.page_fetch),
        "article_lines": [
            (f"f {n % 5}+é.ndjson", n // 5 + 1, generator.line()) for n in range(120)
        ],
        "deals": generator.log(400, generator.deal, first_id=-9),
        "place_responses": generator.log(500, generator.place_response),
        "restaurants": [(n, *generator.restaurant()) for n in range(-2, 50)],
        "model_replies": generator.log(450, generator.model_reply),
    }
    return {
        name: [dict(zip(INPUT_SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in rows_by_table.items()
    }


def _build_taxonomy_files() -> list[tuple]:
    groups = [
        {
            "group_name": "風格",
            "tags": ["日式", "客家", "日式", None],
            "selection_rule": "單選",
        },
        {"tags": ["火鍋", "客家", "免費贈送"], "selection_rule": "多選", "note": 1},
        {"group_name": "空", "selection_rule": "?"},
    ]
    offers = [
        {"key": "treat", "label": "請客", "examples": ["招待", "招待", "", "Café"]},
        {"key": "saving", "examples": ["現折", "打折", "招待"]},
        {"label": "無鍵", "examples": ["火鍋"]},
        {"key": "none", "examples": []},
    ]
    payload = json.dumps(
        {"food_type_groups": groups, "offer_categories": offers}, indent=1
    )
    return [
        ("both.json", payload),
        ("list.json", f"[{payload}]"),
        ("cut.json", payload[:-3]),
    ]


class _DataGenerator(random.Random):
    def log(self, n_rows: int, make_row, first_id: int = 1 << 33) -> list[tuple]:
        rows = [(first_id + 3 * n, *make_row()) for n in range(n_rows)]
        rows += self.choices(rows, k=n_rows // 8) + [rows[n_rows // 2]] * (n_rows // 3)
        self.shuffle(rows)
        return rows

    def pick(self, *values):
        return self.choice(values)

    def instant(self):
        days = self.pick(0, 8, 30, 60, 122, 123, 152)
        return timestamp_at(
            days=days, seconds=self.pick(0, 0, -1, 60, 120, 180.000001, 7200, 9000.007)
        )

    def status(self):
        return self.pick(200, 200, 200, 200, 200, 429, 429, 500, None)

    def words(self, word_limit: int = 8):
        return self.pick(
            None, *["".join(self.choices(WORDS, k=self.randrange(word_limit)))] * 7
        )

    def sparse(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.93}

    def body(self, **fields):
        text = json.dumps(self.sparse(**fields), ensure_ascii=self.random() < 0.3)
        return self.pick(
            self.choice(BROKEN_JSON), text[:-1], f" {text}\t", *[text] * 12
        )

    def search_response(self) -> tuple:
        query_ord = self.randrange(3)
        city = None if query_ord == 2 else self.pick("taipei", "keelung", "nowhere")
        items = [
            self.sparse(link=self.pick(None, *URLS)) for _ in range(self.randrange(5))
        ]
        page_no = self.pick(0, 1, 1, 1, 2, 2, 3, 4)
        attempt = self.randint(1, 3)
        run_id = self.pick(2, 3, 5, 1 << 40, 404)
        body = self.body(items=items)
        return (
            run_id,
            city,
            query_ord,
            page_no,
            attempt,
            self.instant(),
            self.status(),
            body,
        )

    def page_fetch(self) -> tuple:
        titles = [f"<TITLE lang=zh>{title}&#50;</title >" for title in TITLES[1:]]
        fragments = [
            *(
                "<!-- <title>2025</title> -->",
                '<script>"<title>x</title></p>"</SCRIPT>',
                "<p>",
            ),
            *(
                "臺北",
                "基隆",
                "aaaaa",
                "好鍋子",
                "café 🎂",
                "&#x1F382;&#160;",
                "1 < 2 > 0",
                "字" * 790,
            ),
            *(
                f'<A rel=x HREF="{url.replace("&", "&amp;")}">'
                for url in self.sample(URLS, 6)
            ),
            f'<!-- <a href="{URLS[0]}"> -->',
            self.words() or "",
        ]
        html = self.pick("", *titles, titles[1], titles[3]) + "".join(
            self.choices(fragments, k=14)
        )
        fetch_metadata = self.choice(URLS[1:]), self.instant(), self.status()
        return *fetch_metadata, self.pick(None, "", *[html] * 6)

    def line(self) -> str:
        rule = self.sparse(
            brand=self.pick(5, *BRANDS),
            need_member=self.pick(True, False, "true", 1, None),
            rule_text=self.pick("送蛋糕", {"a": 1}, ["a"], True),
            Brand="x",
        )
        timestamps = [
            "2025-03-09T02:30:00Z",
            "2025-03-09T10:30:00.000001+08:00",
            "2025-03-09",
            "昨天",
        ]
        line = self.body(
            city_key=self.pick("taipei", "taipei", "keelung", None, 3),
            source_url=self.pick(None, *URLS[:3]),
            title=self.pick(1.5, *TITLES),
            fetched_at=self.pick(None, 5, *timestamps),
            hot_rank=self.pick(1, 1, "2", 50, 1.7, "n/a", True),
            hot_score=self.pick(40, 40, "39", -9.0, [1]),
            seo_score=self.pick(60, 60, "5.5e1", None),
            final_score=self.pick(48, 48.004, 48.01, "未評分"),
            rules=self.pick(
                None, "x", 7, rule, [], [[rule]], [rule, "junk", None, {}, rule]
            ),
        )
        return line or " \t"

    def deal(self) -> tuple:
        flags = [self.pick(None, True, False) for _ in range(2)]
        source_metadata = {
            "published_on": self.pick(None, date(2024, 2, 29)),
            "fetched_at": self.instant(),
        }
        return (
            self.choice(BRANDS),
            self.choice(CITY_NAMES),
            self.choice(TITLES),
            self.pick(None, *URLS[:3]),
            self.pick(None, 0.0, 11.8, 48.0, 48.0),
            None,
            self.pick(None, "免費贈送", "帳單折扣", " 帳單折扣"),
            *flags,
            self.choice(EXPIRIES),
            self.words(),
            self.pick(None, source_metadata, source_metadata),
            self.instant(),
        )

    def place_response(self) -> tuple:
        def generate_place() -> dict:
            return self.sparse(
                id=f"p{self.randrange(70)}",
                formattedAddress=self.choice(ADDRESSES),
                location=self.sparse(
                    latitude=25
                    + self.pick(0, 0, 0.0011, 0.0027, 0.0049, 0.0064, 0.011, 0.03),
                    longitude=121 + self.pick(0, 0.0013, 0.0031, 0.0082),
                ),
                rating=self.pick(4, 4.1, 4.35),
                userRatingCount=self.pick(0, 7, 1 << 33),
            )

        name = self.pick(TITLES[4][:10], *filter(None, BRANDS))
        query = f"{name} {self.choice(CITY_NAMES[1:])}".strip()
        places = [generate_place() for _ in range(self.pick(0, 1, 1, 2, 3))]
        return query, self.instant(), self.status(), self.body(places=places)

    def restaurant(self) -> tuple:
        hint = self.pick(None, "免費贈送", "帳單折扣 ", "日式")
        return (
            self.choice(BRANDS[::2]),
            self.words(2),
            self.words(self.pick(6, 6, 90)),
            hint,
        )

    def model_reply(self) -> tuple:
        formats = self.choices(["火鍋", "烤肉", "咖啡館"], k=self.randrange(4))
        body = self.body(
            cuisine_category=self.pick(
                *["日式", "台式", "不限制"] * 6, " 日式", "火鍋", 1, None
            ),
            restaurant_category=self.pick(
                *[formats] * 16, "火鍋", ["日式"], [None], [1]
            ),
            promo_type=self.pick(*["免費贈送", "帳單折扣"] * 6, "折扣類"),
            description="🎂" * self.pick(0, 49, 50, 100, 101),
        )
        request_metadata = (
            self.randrange(-2, 54),
            self.pick(1, 2, 5),
            self.randint(1, 3),
        )
        return *request_metadata, self.instant(), self.pick(*ERRORS, *[None] * 9), body

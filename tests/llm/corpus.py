"""Small synthetic corpora and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key doc group size count words lines tokens shape template gone cleaned times copy "
    "fingerprint first kept value paths found spans _route a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a single line of ``n_words`` words made of random letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


EDGE_CASE_ROWS = [
    (900, None, "en", "web"),
    (901, "", None, None),
    (902, " \t\r\n\v\f", "en", None),
    (903, "One", None, "web"),
    (
        904,
        "  Two　wide  words ▁ 😀 İSTANBUL ǅ é \x00 <s> <|endoftext|> 生日快樂\n",
        "zh",
        "é",
    ),
    (905, generate_text(1, 30_000), "en", "web"),
    (906, "a" * 50_000, "en", "web"),
    (907, generate_text(2, 40), "en", "web"),
    (907, generate_text(2, 40), "en", "web"),
    (907, generate_text(3, 40), "en", "web"),
    (None, generate_text(4, 40), "en", "web"),
    (-(2**40), generate_text(5, 40), "en", "Z"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text`` rows, optionally with ``lang`` and ``source``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_COLUMNS)

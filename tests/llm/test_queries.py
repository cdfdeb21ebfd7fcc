from __future__ import annotations

import hashlib
import html
import re
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from perkmill.llm import queries
from perkmill.llm.segments import tokenizer_path
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_token_store import reference_token_ids
from tests.support import data_folder, values

DATA_DIR = data_folder("sf0.001")


def column_by_id(table_name: str, key_column: str, value_column: str) -> dict:
    table = pq.read_table(f"{DATA_DIR}/{table_name}.parquet").sort_by(key_column)
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.fixture(scope="module")
def texts():
    return column_by_id("documents", "doc_id", "text")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_piece_digests(spark, texts):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        payloads = pack_token_ids(ids), tokenizer.decode(ids).encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.piece_digests(spark, DATA_DIR)) == expected


def test_stored_tokens(spark, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = reference_token_ids(text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert values(queries.stored_tokens(spark, DATA_DIR).drop("n_bytes")) == expected


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, texts):
    expected = [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert (
        values(queries.near_duplicates(spark, DATA_DIR), "doc_id", "fingerprint")
        == expected
    )


def test_every_document_is_in_exactly_one_shard(spark, texts):
    actual = values(queries.document_shards(spark, DATA_DIR), "doc_id", "n_bytes")
    assert actual == [(doc_id, len(text.encode())) for doc_id, text in texts.items()]


def test_nearest_embeddings_match_reference_sql(spark):
    connection = duckdb.connect()
    connection.register("embeddings", pq.read_table(f"{DATA_DIR}/embeddings.parquet"))
    expected = sorted(connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
    neighbors_df = queries.nearest_embeddings(spark, DATA_DIR)
    assert [dtype for _, dtype in neighbors_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert values(neighbors_df) == expected


def test_page_articles_match_article_element_text(spark):
    expected = []
    for page_id, page_html in column_by_id("pages", "page_id", "html").items():
        article_html = page_html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert (
        values(queries.page_articles(spark, DATA_DIR), "page_id", "text", "n_chars")
        == expected
    )


def test_quality_verdicts_agree_with_labels(spark):
    data_dir = data_folder("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    quality_df = queries.quality_verdicts(spark, data_dir).filter("not base_failed")
    quality_df = quality_df.join(labels_df, "doc_id")
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.05

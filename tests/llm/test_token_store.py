from __future__ import annotations

import hashlib
import itertools
import struct

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from perkmill.llm.queries import WORD_TOKENIZER
from perkmill.llm.segments import tokenizer_path
from perkmill.llm.token_store import HEADER_FORMAT, MAGIC, Encoding, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
ENCODING = Encoding.from_file(tokenizer_path(WORD_TOKENIZER), end_id=2, by_word=True)
SERIALIZER = ENCODING.serializer()
ROWS = [
    (i, f"{generate_text(i % 7, 20)} {generate_text(i, 3)}") for i in range(600, 0, -1)
] + EDGE_CASE_ROWS


def reference_token_ids(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    TokenStore(spark, path).write(
        with_clashing_columns(documents(spark, ROWS)), ENCODING
    )
    return path


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text(" \t\n\x1c\x85\xa0́Σİ's1.e^,_)")))
def test_per_word_tokenization_matches_full_text_tokenization(text):
    assert np.frombuffer(
        SERIALIZER(pa.array([text]))[0], "<u2"
    ).tolist() == reference_token_ids(text)


def test_all_documents_round_trip_in_id_order(spark, folder):
    rows = TokenStore(spark, folder).read().orderBy("shard", "offset").collect()
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(r[0] for r in ROWS if r[0] is not None),
    ]
    actual = [(r.doc_id, r.ids) for r in rows]
    expected = [(r[0], reference_token_ids(r[1])) for r in ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    start_offsets = itertools.accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    assert [row.start for row in rows] == list(start_offsets)


def test_filtered_index_reads_only_selected_documents(spark, folder):
    store = TokenStore(spark, folder)
    selected_df = store.read(store.index().filter("doc_id in (5, 6, 400)"))
    expected = sorted(
        (i, reference_token_ids(text)) for i, text, *_ in ROWS if i in (5, 6, 400)
    )
    assert values(selected_df, "doc_id", "ids") == expected


def test_dictionary_shrinks_frames_and_allows_independent_decompression(spark, folder):
    entry = TokenStore(spark, folder).index().filter("doc_id = 600").first()
    shard = (folder / f"shard-{entry.shard:07d}.tokens").read_bytes()
    magic, id_bytes, digest = struct.unpack_from(HEADER_FORMAT, shard)
    dictionary = (folder / f"{digest.hex()}.zdict").read_bytes()
    assert (magic, id_bytes, digest) == (MAGIC, 2, hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    token_bytes = decompressor.decompress(shard[entry.offset :][: entry.n_bytes])
    assert np.frombuffer(token_bytes, "<u2").tolist() == reference_token_ids(ROWS[0][1])
    assert entry.n_bytes < 0.6 * len(zstandard.compress(token_bytes))


def test_write_rejects_existing_directory(spark, folder):
    with pytest.raises(FileExistsError):
        TokenStore(spark, folder).write(documents(spark, []), ENCODING)


def test_large_token_ids_round_trip_and_corrupt_dictionary_is_detected(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        Encoding.from_file(path, 0, by_word=True)
    docs_df = documents(spark, [(1, "two  spaces")])
    store = TokenStore(spark, tmp_path / "wide").write(
        docs_df, Encoding.from_file(path, 70_000)
    )
    expected = [*Tokenizer.from_file(path).encode("two  spaces").ids, 70_000]
    assert values(store.read(), "ids") == [expected]
    next(tmp_path.glob("wide/*.zdict")).write_bytes(b"damaged on purpose")
    with pytest.raises(PythonException, match="not the one"):
        store.read().collect()


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, tmp_path / "empty").write(documents(spark, []), ENCODING)
    assert store.read().collect() == []

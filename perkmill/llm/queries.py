"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.line_templates import drop_template_lines
from perkmill.llm.main_text import extract_main_text
from perkmill.llm.mixing import cyclic_weights, mix_sources
from perkmill.llm.pieces import encode_documents
from perkmill.llm.quality import evaluate_quality
from perkmill.llm.segments import tokenizer_path
from perkmill.llm.sharding import assign_shards, write_shards
from perkmill.llm.simhash import near_duplicate_groups
from perkmill.llm.token_store import Encoding, TokenStore
from perkmill.llm.vector_search import is_valid_vector, top_k_inner_products
from perkmill.sources.dataset import Dataset
from perkmill.sources.scratch import allocate_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
N_SHARDS = 64

# Brute-force reference implementation of ``nearest_embeddings`` in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).scan_table("documents")


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = _read_documents(spark, sf_dir)
    model_path = tokenizer_path(PIECE_MODEL)
    return encode_documents(docs, model_path, packed=True, decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words used per document in a mix with source weights 1, 2, 3, 1, ..."""
    docs = _read_documents(spark, sf_dir)
    return mix_sources(docs, cyclic_weights(docs)).usage()


def documents_without_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents, removing boilerplate lines whose templates recur across documents."""
    return drop_template_lines(_read_documents(spark, sf_dir))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's offset, length and checksum."""
    encoding = Encoding.from_file(tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True)
    store = TokenStore(spark, allocate_scratch_folder(spark)).write(
        _read_documents(spark, sf_dir), encoding
    )
    return store.read(packed=True).selectExpr(
        "doc_id",
        "start",
        "length(ids) div 4 as n_tokens",
        "crc32(ids) as ids_crc32",
        "n_bytes",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sharded corpus and read back each document's slot and shard."""
    sharded_docs = assign_shards(_read_documents(spark, sf_dir), range(N_SHARDS))
    stored_docs = write_shards(sharded_docs, allocate_scratch_folder(spark))
    return stored_docs.selectExpr(
        "doc_id", "slot", "shard", "bigint(octet_length(text)) as n_bytes"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other embeddings by fixed-point inner product for every 50th id."""
    embeddings = Dataset(spark, sf_dir).scan_table("embeddings")
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = embeddings.select(
        "vec_id",
        F.when(is_valid_vector(F.col("embedding")), quantized).alias("embedding"),
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(Dataset(spark, sf_dir).scan_table("pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "by_consensus")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail result for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(_read_documents(spark, sf_dir))
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )

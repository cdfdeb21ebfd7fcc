"""Convert raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.line_templates import TemplateRules, drop_template_lines
from perkmill.llm.mixing import cyclic_weights, mix_sources
from perkmill.llm.pieces import encode_documents
from perkmill.llm.quality import filter_by_quality
from perkmill.llm.queries import PIECE_MODEL
from perkmill.llm.segments import tokenizer_path
from perkmill.llm.simhash import drop_near_duplicates
from perkmill.sources.dataset import Dataset
from perkmill.sources.scratch import allocate_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates. Rows are kept even if their text becomes empty.

    The first occurrence of each template is kept: near-duplicate documents are still in the corpus
    at this stage, so their shared text would otherwise be removed from every copy.
    """
    return drop_template_lines(docs, TemplateRules(keep_first=True))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates. Documents with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents with source weights 1, 2, 3, 1, ...; each appears 0 to 3 times."""
    return mix_sources(docs, cyclic_weights(docs)).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ``ids`` (little-endian 32-bit) and add SHA-256 checksums."""
    encoded = encode_documents(
        docs, tokenizer_path(PIECE_MODEL), packed=True, decode=True
    )
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("ids", "decoded")}
    return encoded.withColumns(digests).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("mix_sources", mix_documents),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).scan_table("documents")
    for _, stage in STAGES:
        output_dir = allocate_scratch_folder(spark)
        # Clean up each stage's intermediate results as soon as its output is written.
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs

"""Binary storage for token ids, with random access to individual documents.

Each document's ids are one zstandard frame. Short frames have too little context to compress well
on their own, so all frames share a dictionary trained on serialized id arrays.

    <folder>/<SHA-256>.zdict    the dictionary, named after its hash
    <folder>/shard-<n>.tokens   a header (magic, bytes per id, dictionary hash), then the frames
    <folder>/index/             Parquet: doc_id, start, n_tokens, shard, offset, n_bytes

Ids are little-endian and unsigned, two bytes wide if the vocabulary fits and four otherwise. Tasks
write shards through Arrow's file systems to a temporary path and rename them on completion, so
task retries are idempotent. The index is written last: a store without one is incomplete.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import struct
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perkmill.llm.documents import or_empty
from perkmill.llm.segments import CHUNK_BYTES, SegmentCache
from perkmill.sources import files
from perkmill.sources.scratch import materialize

MAGIC = b"PMTOKEN1"
HEADER_FORMAT = "<8sB32s"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard bigint, offset bigint, n_bytes bigint"

_INDEX_COLUMNS = [field.split()[0] for field in INDEX_SCHEMA.split(",")]
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" ^ "
_PUNCTUATION = ".,;:!?)]}#$%&*"


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings: a tokenizers JSON ``definition`` and the end-of-document token id.

    Set ``by_word`` only for a tokenizer that drops whitespace and never merges across it or
    between a letter and the punctuation after it. Each task then tokenizes each distinct word once,
    which is several times faster.
    """

    definition: str
    end_id: int
    id_bytes: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoding:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        max_id = max(end_id, *tokenizer.get_vocab().values())
        encoding = cls(definition, end_id, 2 if max_id < 1 << 16 else 4, by_word)
        if by_word:
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            punctuation_samples = [f"It is{char} etc{char}" for char in _PUNCTUATION]
            samples = pa.array([" \t\n\v\f\r", *punctuation_samples, *added_tokens])
            if encoding.serializer()(samples) != replace(
                encoding, by_word=False
            ).serializer()(samples):
                raise ValueError(
                    f"{path} gives other ids when it is applied word by word"
                )
        return encoding

    def serializer(self) -> Callable[[pa.Array], list[bytes]]:
        """Build a function that tokenizes texts into serialized id arrays. Call once per task."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        end_token = self.end_id.to_bytes(self.id_bytes, "little")

        def encode(text: str) -> np.ndarray:
            (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(encoded.ids, f"<u{self.id_bytes}")

        separator_ids = encode(_WORD_SEPARATOR.decode())
        separator_id = separator_ids[0] if len(separator_ids) == 1 else -1

        def encode_batch(words: list[bytes]) -> list[bytes]:
            """Encode words in one call for speed, or individually if any contains the separator."""
            ids = encode(_WORD_SEPARATOR.join(words).decode())
            ends = (np.flatnonzero(ids == separator_id) * self.id_bytes).tolist()
            if len(ends) != len(words) - 1:
                return [encode(word.decode()).tobytes() for word in words]
            starts = [0, *(end + self.id_bytes for end in ends)]
            packed = ids.tobytes()
            return [packed[start:end] for start, end in zip(starts, [*ends, None])]

        def encode_words(words: list[bytes]) -> Iterator[bytes]:
            batches = (
                words[i : i + _WORDS_PER_CALL]
                for i in range(0, len(words), _WORDS_PER_CALL)
            )
            return itertools.chain.from_iterable(map(encode_batch, batches))

        word_cache = SegmentCache()

        def serialize(texts: pa.Array) -> list[bytes]:
            if self.by_word:
                return [
                    ids + end_token
                    for ids in word_cache.encode(_split_words(texts), encode_words)
                ]
            return [encode(text).tobytes() + end_token for text in texts.to_pylist()]

        return serialize


class TokenStore:
    """Reads and writes tokenized documents in a folder that all executors must be able to access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))

    def write(
        self,
        docs: DataFrame,
        encoding: Encoding,
        shard_text_bytes: int = 128 << 20,
        dictionary_bytes: int = 110 << 10,
        sample_size: int = 2000,
        short_text_bytes: int = 8 << 10,
        level: int = 3,
    ) -> TokenStore:
        """Tokenize each ``text`` in full and write to a new folder in ascending ``doc_id`` order.

        The dictionary is trained on at most ``sample_size`` documents of up to
        ``short_text_bytes``, sampled by hash from the whole table. It affects only file size.

        Null text is treated as empty and stored as just the end id. Null ids sort first, and rows
        with duplicate ids are all stored, ordered by text hash. Empty input produces a store with
        an empty index. Other columns are ignored.
        """
        if files.exists(self.spark, self.folder):
            raise FileExistsError(f"A token store needs a new folder: {self.folder}")
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            or_empty(F.make_valid_utf8("text")).alias("text"),
        )
        text_bytes = F.octet_length("text")
        is_short = text_bytes <= short_text_bytes
        n_bytes, n_short = texts.agg(
            F.zeroifnull(F.sum(text_bytes)), F.count_if(is_short)
        ).first()
        is_sampled = F.pmod(F.xxhash64("doc_id", "text"), max(n_short, 1)) < sample_size
        sample = (
            texts.filter(is_short & is_sampled)
            .orderBy(F.hash("text"), "text")
            .limit(sample_size)
        )
        dictionary = _train_dictionary(sample, encoding, dictionary_bytes)

        file_system, root = _open_folder(self.folder)
        file_system.create_dir(root)
        digest = hashlib.sha256(dictionary).digest()
        with file_system.open_output_stream(_dictionary_path(root, digest)) as out:
            out.write(dictionary)

        n_cores = self.spark.sparkContext.defaultParallelism
        n_shards = n_cores * max(1, math.ceil(n_bytes / shard_text_bytes / n_cores))
        sort_keys = ["doc_id", F.xxhash64("text")]
        shards = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_shard = _shard_writer(self.folder, encoding, dictionary, level)
        with _limit_arrow_batch_size(self.spark):
            entries = materialize(shards.mapInArrow(write_shard, INDEX_SCHEMA))

        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
        shard_starts = shard_totals.selectExpr(
            "shard", "sum(n) over (order by shard) - n as n_earlier"
        )
        index = entries.join(shard_starts, "shard").withColumn(
            "start", F.expr("n_earlier + start")
        )
        index.select(_INDEX_COLUMNS).write.parquet(f"{self.folder}/index")
        return self

    def index(self) -> DataFrame:
        """Return each document's location; ``start`` is the token count of all preceding ones."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Add ``ids`` to the given index entries (all by default), reading only their frames.

        ``packed`` returns little-endian 32-bit integers in one binary value instead of an array. A
        corrupt frame or a dictionary hash mismatch fails the job.
        """
        entries = (self.index() if entries is None else entries).select(_INDEX_COLUMNS)
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = entries.repartitionByRange(n_partitions, "shard", "offset")
        schema = f"{INDEX_SCHEMA}, ids {'binary' if packed else 'array<int>'}"
        read_frames = _frame_reader(self.folder, packed)
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            read_frames, schema
        )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batch size so that a task's copies of each batch leave memory for the word cache."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and between letters and punctuation, so "end." reuses a cached "end"."""
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(
            texts, f"([a-zA-Z])([{re.escape(_PUNCTUATION)}])", r"\1 \2"
        )
    )


def _train_dictionary(sample: DataFrame, encoding: Encoding, n_bytes: int) -> bytes:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize = encoding.serializer()
        payloads = [ids for batch in batches for ids in serialize(batch["text"])]
        try:
            dictionary = zstandard.train_dictionary(n_bytes, payloads).as_bytes()
        except zstandard.ZstdError:
            # Not enough training data. Fall back to using the sample as a raw-content dictionary.
            dictionary = (MAGIC + b"".join(payloads))[:n_bytes]
        yield pa.record_batch({"dictionary": [dictionary]})

    rows = sample.coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0].dictionary) if rows else MAGIC


def _shard_writer(folder: str, encoding: Encoding, dictionary: bytes, level: int):
    header = struct.pack(
        HEADER_FORMAT, MAGIC, encoding.id_bytes, hashlib.sha256(dictionary).digest()
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context = TaskContext.get()
        serialize = encoding.serializer()
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        file_system, root = _open_folder(folder)
        shard = task_context.partitionId()
        start = 0
        offset = HEADER_BYTES
        temp_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as out:
            out.write(header)
            for batch in itertools.chain([first_batch], batches):
                entries = []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), serialize(batch["text"])
                ):
                    n_tokens = len(ids) // encoding.id_bytes
                    n_bytes = out.write(compressor.compress(ids))
                    entries.append((doc_id, start, n_tokens, shard, offset, n_bytes))
                    start, offset = start + n_tokens, offset + n_bytes
                columns = [pa.array(column, pa.int64()) for column in zip(*entries)]
                yield pa.record_batch(columns, _INDEX_COLUMNS)
        file_system.move(temp_path, _shard_path(root, shard))

    return write_shard


def _frame_reader(folder: str, packed: bool):
    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_folder(folder)

        @cache
        def get_decompressor(digest: bytes) -> zstandard.ZstdDecompressor:
            with file_system.open_input_stream(
                _dictionary_path(root, digest)
            ) as source:
                dictionary = source.read()
            if hashlib.sha256(dictionary).digest() != digest:
                raise ValueError(
                    f"The dictionary in {folder} is not the one that the shards need"
                )
            return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

        for group in itertools.chain.from_iterable(
            map(_group_adjacent_frames, batches)
        ):
            path = _shard_path(root, group["shard"][0].as_py())
            sizes = group["n_bytes"].to_pylist()
            with file_system.open_input_file(path) as shard_file:
                magic, id_bytes, digest = struct.unpack(
                    HEADER_FORMAT, shard_file.read(HEADER_BYTES)
                )
                frames = pa.BufferReader(
                    shard_file.read_at(sum(sizes), group["offset"][0].as_py())
                )
            if magic != MAGIC:
                raise ValueError(f"{path} is no token shard")
            payloads = map(get_decompressor(digest).decompress, map(frames.read, sizes))
            ids = [
                np.frombuffer(payload, f"<u{id_bytes}").astype("<i4")
                for payload in payloads
            ]
            yield group.append_column(
                "ids", pa.array([a.tobytes() for a in ids] if packed else ids)
            )

    return read_frames


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index entries into contiguous byte ranges of a few megabytes, one per read."""
    shard, offset, n_bytes = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    is_boundary = (
        (np.diff(shard) != 0)
        | (np.diff(offset) != n_bytes[:-1])
        | (np.diff(offset >> 22) != 0)
    )
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(entries)]
    return (entries[start:end] for start, end in itertools.pairwise(boundaries))


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://"), safe=":/@"))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.tokens"


def _dictionary_path(root: str, digest: bytes) -> str:
    return f"{root}/{digest.hex()}.zdict"

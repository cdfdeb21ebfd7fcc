"""SentencePiece encoding for byte-pair encoding (BPE) vocabularies, and decoding.

A text starts as single characters. A priority queue holds every adjacent pair of symbols that forms
a vocabulary piece. The highest-scoring pair is merged (leftmost on ties) and the two resulting
pairs are queued (Kudo and Richardson, "SentencePiece", 2018). Pieces never span a word boundary,
so words are encoded independently, and each task encodes a distinct word only once.

The sentencepiece library handles model loading, normalisation and decoding. It also validates the
merges: in every Arrow batch, all newly encoded words (or optionally all full texts) are encoded by
both implementations, and any mismatch fails the job. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from perkmill.functions.columns import ColumnOrName
from perkmill.llm.documents import or_empty
from perkmill.llm.segments import SegmentCache, iter_chunk_slices

ID_TYPE = "<i4"

_WORD_BOUNDARY_MARKER = "▁"
_WORDS_PER_CHECK = 64

# This byte never occurs in valid UTF-8, so it can safely delimit the segments of a text.
_SEGMENT_DELIMITER = b"\xff"


def merge_symbols(segment: str, get_cost: Callable[[str], float | None]) -> list[str]:
    """Return the symbols left after all BPE merges. ``get_cost`` gives a piece's negated score."""
    n = len(segment)
    # For the symbol starting at i: its end offset (0 once merged away) and its predecessor's start.
    ends = list(range(1, n + 2))
    prev_starts = list(range(-1, n))
    heap = [
        (cost, i, i + 2)
        for i in range(n - 1)
        if (cost := get_cost(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        middle = ends[left]
        if not middle or ends[middle] != end:
            continue
        ends[left], ends[middle], prev_starts[end] = end, 0, left
        if left and (cost := get_cost(segment[prev_starts[left] : end])) is not None:
            heappush(heap, (cost, prev_starts[left], end))
        if end < n and (cost := get_cost(segment[left : ends[end]])) is not None:
            heappush(heap, (cost, left, ends[end]))
    return [segment[i : ends[i]] for i in range(n) if ends[i]]


class PieceEncoder:
    """BPE encoder for one SentencePiece model, with a cache of encoded words."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._costs = {}
        self._ids = {}
        self._byte_ids = {}
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = _pack_id(token_id)
            elif not (processor.is_control(token_id) or processor.is_unknown(token_id)):
                self._costs[piece], self._ids[piece] = -processor.get_score(
                    token_id
                ), _pack_id(token_id)
        # Replacements that insert a delimiter at boundaries no piece in this vocabulary can span.
        self._cuts = []
        marker = _WORD_BOUNDARY_MARKER.encode()
        if not any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            self._cuts += [
                (marker, _SEGMENT_DELIMITER + marker),
                (marker + _SEGMENT_DELIMITER, marker),
            ]
        if not any("\n" in piece for piece in self._ids):
            self._cuts += [(b"\n", _SEGMENT_DELIMITER + b"\n" + _SEGMENT_DELIMITER)]
        self._cache = SegmentCache()

    def encode(self, texts: list[str], check_texts: bool = False) -> list[bytes]:
        """Return the packed token ids of each text, without BOS and EOS ids."""
        encoded = self._encode(texts)
        if check_texts:
            self._check(texts, encoded)
        else:
            self._check_words(self._cache.last_encoded)
        return encoded

    def _encode(self, texts: list[str]) -> list[bytes]:
        normalized = [self.library.normalize(text).encode() for text in texts]
        for old, new in self._cuts:
            normalized = [text.replace(old, new) for text in normalized]
        segments = pc.split_pattern(
            pa.array(normalized, pa.binary()), _SEGMENT_DELIMITER
        )
        return self._cache.encode(
            segments, lambda uncached: map(self._encode_segment, uncached)
        )

    def _encode_segment(self, segment: bytes) -> bytes:
        symbols = merge_symbols(segment.decode(), self._costs.get)
        return b"".join(
            [self._ids.get(symbol) or self._as_bytes(symbol) for symbol in symbols]
        )

    def _as_bytes(self, character: str) -> bytes:
        if not self._byte_ids:
            raise ValueError(
                f"The model has no piece for {character!r}, and no byte fallback"
            )
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _check_words(self, words: list[bytes]) -> None:
        groups = (
            words[i : i + _WORDS_PER_CHECK]
            for i in range(0, len(words), _WORDS_PER_CHECK)
        )
        texts = [
            b"\n".join(group).decode().replace(_WORD_BOUNDARY_MARKER, " ")
            for group in groups
        ]
        self._check(texts, self._encode(texts))

    def _check(self, texts: list[str], encoded: list[bytes]) -> None:
        for text, packed in zip(texts, encoded):
            if packed != self.library.encode_as_numpy(text).astype(ID_TYPE).tobytes():
                raise ValueError(
                    "The merges differ from the sentencepiece library's. Only BPE models without "
                    f"user-defined or unused pieces are supported. The text was {text!r:.200}"
                )


def encode_documents(
    docs: DataFrame,
    model_path: str,
    add_bos_eos: bool = True,
    packed: bool = False,
    decode: bool = False,
    check_texts: bool = False,
) -> DataFrame:
    """Tokenise each row's ``text`` without truncation, adding ``ids`` and ``n_tokens``.

    ``add_bos_eos`` wraps each text in the model's BOS and EOS ids. ``packed`` returns the ids as
    one binary value of little-endian 32-bit integers instead of an array. ``decode`` also adds the
    round-tripped text as ``decoded``. ``check_texts`` validates every full text against the library
    rather than just each new word, which is slower but also verifies the word segmentation.

    Null text is treated as empty. Each input row produces one output row, including duplicates, and
    empty input produces none. Other columns pass through unless an added column has the same name.
    """
    model = Path(model_path).read_bytes()
    output_fields = {"ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    output_fields |= {"decoded": "string"} if decode else {}

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()))
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        special_ids = (encoder.library.bos_id(), encoder.library.eos_id())
        bos, eos = (
            _pack_id(token_id) if add_bos_eos and token_id >= 0 else b""
            for token_id in special_ids
        )
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                encoded_texts = encoder.encode(texts[chunk].to_pylist(), check_texts)
                blobs = [bos + blob + eos for blob in encoded_texts]
                ids = [np.frombuffer(blob, ID_TYPE) for blob in blobs]
                columns = [
                    pa.array(blobs) if packed else pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(len, ids), pa.int64()),
                ]
                if decode:
                    columns.append(_decode_batch(encoder.library, ids))
                yield pa.StructArray.from_arrays(columns, list(output_fields))
            pa.default_memory_pool().release_unused()

    # All output fields share one UDF expression, so Spark evaluates it only once.
    encoded = encode_pieces(or_empty(F.make_valid_utf8("text")))
    return docs.withColumns({name: encoded[name] for name in output_fields})


def decode_ids(ids: ColumnOrName, model_path: str) -> Column:
    """Decode token id arrays to text. Null arrays are treated as empty and null ids are skipped."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield _decode_batch(processor, [row.values.to_numpy() for row in batch])

    return decode_pieces(F.coalesce(F.array_compact(ids), F.array()).cast("array<int>"))


def _decode_batch(
    processor: SentencePieceProcessor, batch: list[np.ndarray]
) -> pa.Array:
    return pa.array(
        [processor.decode(ids) if len(ids) else "" for ids in batch], pa.string()
    )


def _pack_id(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")

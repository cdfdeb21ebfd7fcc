"""Per-task tokenisation helpers for chunking Arrow batches and caching encoded segments."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# About 150 MB per task. The cache is cleared when full, which affects speed but not results.
CACHED_SEGMENTS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a string or binary array into chunks of about ``CHUNK_BYTES``, keeping values whole."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(values)]))


class SegmentCache:
    """Cache of packed token ids for text segments that can be encoded independently."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}
        self.last_encoded: list[bytes] = []

    def encode(
        self,
        texts: pa.ListArray,
        encode_segments: Callable[[list[bytes]], Iterable[bytes]],
    ) -> list[bytes]:
        """Encode texts given as lists of UTF-8 segments, copying only distinct ones to Python."""
        cache = self._known
        if len(cache) > CACHED_SEGMENTS:
            cache.clear()
        dict_encoded = texts.flatten().cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.last_encoded = uncached = list(
            itertools.filterfalse(cache.__contains__, distinct)
        )
        cache.update(zip(uncached, encode_segments(uncached), strict=True))
        ids = pa.array(list(map(cache.__getitem__, distinct)), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, ids), b""
        ).to_pylist()

"""Shard assignment using Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of a prime number of slots. Shards fill the lookup table
round-robin, each taking its next free slot. Slot counts therefore differ by at most one, and adding
or removing a shard reassigns few other rows. A row's slot is determined by the hash of its key.

The table depends only on the configuration and has at most ``MAX_SLOTS`` entries. It is broadcast,
so assignment takes one lookup per row, with no shuffle and no Python on executors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, nested_lit
from perkmill.llm.documents import wrap_documents

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 21


def build_lookup_table(
    shards: Iterable[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Map each slot to a shard. With at least 100 slots per shard, the imbalance is within 1%."""
    shards = sorted(set(shards))
    is_prime = n_slots > 1 and all(
        n_slots % d for d in range(2, math.isqrt(n_slots) + 1)
    )
    if not (is_prime and 0 < len(shards) <= n_slots <= MAX_SLOTS):
        raise ValueError(
            f"Need shards, and a prime number of slots from theirs to {MAX_SLOTS}"
        )
    slot_to_shard: dict[int, int] = {}

    def iter_free_slots(shard: int) -> Iterator[int]:
        offset, stride = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
        )
        probes = itertools.count(offset % n_slots, stride % (n_slots - 1) + 1)
        return (
            probe % n_slots for probe in probes if probe % n_slots not in slot_to_shard
        )

    round_robin = itertools.cycle([(shard, iter_free_slots(shard)) for shard in shards])
    for shard, free_slots in itertools.islice(round_robin, n_slots):
        slot_to_shard[next(free_slots)] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    key: ColumnOrName = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key, regardless of the text. Rows with equal keys go to the same
    shard, including duplicates and rows with a null key. The row count is preserved, empty input
    stays empty, and all other columns pass through.
    """
    slot_to_shard = nested_lit(build_lookup_table(shards, n_slots), "array<int>")
    lookup_df = docs.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(slot_to_shard).alias("key", "shard")
    )
    slot = F.pmod(F.xxhash64(key), n_slots).cast("int")
    keyed_docs = wrap_documents(
        docs.withColumn("slot", slot).drop("shard"), F.col("slot")
    )
    return keyed_docs.join(F.broadcast(lookup_df), "key", "left").select(
        "doc.*", "shard"
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet to a new folder, partitioned by ``shard``, and read them back.

    A shard that is too large for one task, e.g. due to a hot key, is split into several files.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)

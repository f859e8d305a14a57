"""Assign rows to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer", NSDI 2016. Each
shard has its own permutation of the lookup table's slots, and shards claim their next free slot in
round-robin order. This balances slots across shards and moves few rows when a shard is added or
removed.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import unpack_row, pack_row
from daybook.operators.names import column_named
from daybook.sources.datasets import create_small_df

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**22


@dataclass(frozen=True)
class ShardLookupTable:
    """Slot-to-shard mapping, capped at ``MAX_SLOTS`` entries so that it can be broadcast."""

    owners: tuple[int, ...]

    @classmethod
    def even(cls, n_shards: int, n_slots: int = DEFAULT_SLOTS) -> ShardLookupTable:
        """Build a table for shards 0 to ``n_shards - 1`` whose slot counts differ by at most one."""
        return cls.weighted(dict.fromkeys(range(n_shards), 1.0), n_slots)

    @classmethod
    def weighted(
        cls, weights: Mapping[int, float], n_slots: int = DEFAULT_SLOTS
    ) -> ShardLookupTable:
        """Build a table that allocates slots to each shard in proportion to its weight.

        ``n_slots`` must be prime, and must not change if shard assignments are to remain stable.
        """
        if not 2 <= n_slots <= MAX_SLOTS or not _is_prime(n_slots):
            raise ValueError(f"n_slots must be a prime of at most {MAX_SLOTS}")
        if not 0 < len(weights) <= n_slots or min(weights.values()) <= 0:
            raise ValueError(
                "There must be 1 to n_slots shards, all of positive weight"
            )
        permutations = {
            shard: _iter_slot_permutation(shard, n_slots) for shard in weights
        }
        shard_heap = sorted((0.0, shard) for shard in weights)
        owners: list[int | None] = [None] * n_slots
        for _ in range(n_slots):
            priority, shard = shard_heap[0]
            owners[
                next(slot for slot in permutations[shard] if owners[slot] is None)
            ] = shard
            heapq.heapreplace(shard_heap, (priority + 1 / weights[shard], shard))
        return cls(tuple(owners))


def assign_shards(
    df: DataFrame, table: ShardLookupTable, *, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, using a broadcast join to avoid a shuffle.

    The slot is a hash of the key cast to string, so it does not depend on the key's type or on any
    other column. Rows with equal keys, including duplicate rows and all rows with a null key, go to
    the same shard. The row count is preserved, and empty input gives empty output.
    """
    lookup_df = create_small_df(
        df.sparkSession, enumerate(table.owners), "slot INT, shard INT"
    )
    slot = F.pmod(
        F.xxhash64(column_named(key_col).cast("string")), F.lit(len(table.owners))
    )
    slotted_df = df.select(pack_row(df).alias("row"), slot.cast("int").alias("slot"))
    return unpack_row(
        slotted_df.join(F.broadcast(lookup_df), "slot"), "row", "slot", "shard"
    )


def write_shards(
    df: DataFrame, table: ShardLookupTable, location: str, *, key_col: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitions to ``<location>/shard=<n>`` and return the data read back from them.

    ``location`` must not exist. Large shards are split across multiple tasks and files.
    """
    sharded_df = assign_shards(df, table, key_col=key_col)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(location)


def _iter_slot_permutation(shard: int, n_slots: int) -> Iterator[int]:
    """Iterate over the shard's slot permutation. ``n_slots`` is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))

"""Partition documents into size-bounded blocks and find duplicate fingerprints across the corpus.

A corpus has about one fingerprint per ten bytes. One Spark row per fingerprint would take several
times the size of the text, so each block packs all its records for a target into a single row.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daybook.llm.arrays import flatten_to_bytes, find_runs
from daybook.llm.columns import utf8_or_empty
from daybook.operators.names import column_named

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 32


class PackedRecordCodec:
    """Serializes one record type as rows of ``target``, ``origin`` and a packed array per field.

    The field named by ``compressed`` is compressed with Zstandard, which achieves a much better
    ratio on text than Spark's default shuffle codec.
    """

    def __init__(self, compressed: str | None = None, **fields: DTypeLike) -> None:
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self._compressed = compressed
        self.schema = "target INT, origin INT, " + ", ".join(
            f"{name} BINARY" for name in fields
        )

    def pack(
        self, origin: int, targets: np.ndarray, records: Mapping[str, np.ndarray]
    ) -> pa.Table:
        """Pack records into one row per distinct target, preserving their order within each."""
        order = np.argsort(targets, kind="stable")
        starts, _ = find_runs(targets[order])
        columns = {
            "target": targets[order[starts]].astype(np.int32),
            "origin": np.full(len(starts), origin, np.int32),
        }
        for name, dtype in self._fields.items():
            offsets = (np.append(starts, len(order)) * dtype.itemsize).astype(np.int64)
            data = records[name][order].astype(dtype.base, copy=False).ravel()
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            packed = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            if name == self._compressed:
                packed = _map_binary(zstandard.ZstdCompressor(1).compress, packed)
            columns[name] = packed.cast(pa.binary())
        return pa.table(columns)

    def unpack(self, rows: pa.Table) -> dict[str, np.ndarray]:
        """Unpack rows into one array per field plus ``origin``, skipping other record types."""
        rows = rows.select(["origin", *self._fields]).drop_null()
        records = {}
        for name, dtype in self._fields.items():
            packed = rows[name]
            if name == self._compressed:
                packed = _map_binary(zstandard.ZstdDecompressor().decompress, packed)
            data, offsets = flatten_to_bytes(packed)
            records[name] = data.view(dtype.base).reshape(-1, *dtype.shape)
        records["origin"] = np.repeat(
            rows["origin"].to_numpy(), np.diff(offsets) // dtype.itemsize
        )
        return records


def _map_binary(
    function: Callable[[bytes], bytes], values: pa.Array | pa.ChunkedArray
) -> pa.Array:
    return pa.array([function(value.as_py()) for value in values], pa.large_binary())


FINGERPRINTS = PackedRecordCodec(remainder="<u4", occurrences="<u4")


class Corpus(NamedTuple):
    """A corpus of UTF-8 ``(doc_id, text)`` rows, with its block count and duplicate ID flags.

    ``has_crowded_id`` indicates skew: the rows of one duplicate ID (including null) together
    exceed the block size.
    """

    texts: DataFrame
    n_blocks: int
    has_repeated_id: bool
    has_crowded_id: bool


def measure_corpus(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> Corpus:
    """Profile ``docs`` for blocks of about ``block_bytes``. Only IDs and lengths are shuffled."""
    texts = docs.select(
        column_named(id_col).cast("long").alias("doc_id"),
        utf8_or_empty(text_col).alias("text"),
    )
    sizes_by_id = texts.groupBy("doc_id").agg(
        F.sum(F.length("text") + _ROW_BYTES).alias("n_bytes"),
        (F.count("*") > 1).alias("repeats"),
    )
    sizes = sizes_by_id.agg(
        F.sum("n_bytes"), F.max(F.when(F.col("repeats"), F.col("n_bytes")))
    ).first()
    total_bytes, max_duplicate_id_bytes = (size or 0 for size in sizes)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), n_cores)
    return Corpus(
        texts,
        n_blocks,
        max_duplicate_id_bytes > 0,
        max_duplicate_id_bytes > block_bytes,
    )


def deal(texts: DataFrame, n_blocks: int, *keys: str) -> GroupedData:
    """Group rows into blocks by a hash of ``keys``. Include the ID to spread duplicate texts."""
    block = F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int")
    return texts.withColumn("block", block).groupBy("block")


def hashes_to_fingerprints(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Convert hashes to fingerprints: a bucket ID (high 32 bits) and a remainder (low 32 bits)."""
    return (hashes >> 32) * np.uint64(n_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF


def emit_fingerprint_counts(block: int, fingerprints: np.ndarray) -> pa.Table:
    """Count each distinct fingerprint in a block and pack the counts by target bucket."""
    sorted_fingerprints = np.sort(fingerprints)
    starts, counts = find_runs(sorted_fingerprints)
    distinct = sorted_fingerprints[starts]
    return FINGERPRINTS.pack(
        block, distinct >> 32, {"remainder": distinct, "occurrences": counts}
    )


def find_repeated_fingerprints(partial_counts: DataFrame) -> DataFrame:
    """Return, for each block, the global counts of its fingerprints that occur more than once."""

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        partials = FINGERPRINTS.unpack(rows)
        indices = np.arange(len(partials["origin"]), dtype=np.uint64)
        sorted_keys = np.sort(partials["remainder"].astype(np.uint64) << 32 | indices)
        order = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
        starts, n_blocks = find_runs(sorted_keys >> 32)
        totals = np.add.reduceat(partials["occurrences"][order], starts, dtype=np.int64)
        totals = np.repeat(np.minimum(totals, 0xFFFFFFFF), n_blocks)
        order = order[totals > 1]
        totals = totals[totals > 1]
        records = {"remainder": partials["remainder"][order], "occurrences": totals}
        return FINGERPRINTS.pack(
            rows["target"][0].as_py(), partials["origin"][order], records
        )

    return partial_counts.groupBy("target").applyInArrow(
        aggregate_bucket, FINGERPRINTS.schema
    )


class FingerprintCounts:
    """Lookup of a block's global fingerprint counts, built from ``find_repeated_fingerprints``."""

    def __init__(self, global_counts: pa.Table) -> None:
        repeated = FINGERPRINTS.unpack(global_counts)
        buckets = repeated["origin"].astype(np.uint64)
        self._repeated = pd.Index(buckets << 32 | repeated["remainder"])
        self._counts = np.append(repeated["occurrences"], np.uint32(1))

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return self._counts[self._repeated.get_indexer(fingerprints)]

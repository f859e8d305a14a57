"""Deduplicate exact substrings across documents using merged Burrows-Wheeler transforms (BWT).

A window is ``min_length`` consecutive bytes. Identical windows must end up in the same merge, so
the corpus is first partitioned in a way that preserves every match:

1. A window's anchor is its minimizer: the minimum hash among its substrings of about half its
   length. Identical windows have the same anchor. Consecutive windows with the same anchor form a
   segment (also called a piece).
2. Anchors are counted across the corpus. A segment with a unique anchor cannot contain duplicates.
3. The remaining segments are deduplicated within each block and shuffled to their anchor's bucket.
   Windows with a skewed anchor are routed individually by their own hash, so that no bucket is too
   large for one task.
4. Each bucket splits its segments into shards, computes the BWT of each and merges them (``bwt``).
   The intervals with a common prefix of ``min_length`` give the first document of every window.
5. Each block removes the windows that first occur in an earlier document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import arrays, blocks, bwt
from daybook.llm.shipping import ship_library

ANCHOR_SKEW_THRESHOLD = 100_000

_RESULT_SCHEMA = (
    "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, "
    "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY, n_copies BIGINT"
)
_MAX_WINDOWS = 27
_DUPLICATE_FLAGS_CODEC = blocks.PackedRecordCodec(
    number="<u4", repeated_windows=("u1", math.ceil(_MAX_WINDOWS / 8))
)

# Batch sizes, chosen for CPU cache locality and to bound memory usage.
_HASH_CHUNK_BYTES = 1 << 15
_GATHER_BATCH_SIZE = 1 << 18
_MERGE_BATCH_BYTES = 1 << 19
_REPLICATION_BATCH_ROWS = 1 << 14


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    block_bytes: int = blocks.BLOCK_BYTES,
    crowded_anchor: int = ANCHOR_SKEW_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a lower id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (byte offsets, end exclusive) and the remaining bytes in ``kept``. ``kept`` is binary
    because a span boundary may split a multi-byte character. Matches never cross document
    boundaries and are evaluated against the original input.

    Null and empty texts have zero bytes, and duplicates within a single text are retained. Rows
    with the same id, such as duplicate rows, are not deduplicated against each other. Null ids sort
    last. Each text must fit in one task. Other columns are ignored, and empty input gives empty
    output.
    """
    if not 1 <= min_length <= 10_000:
        raise ValueError("min_length must be between 1 and 10,000")
    ship_library(docs.sparkSession)
    corpus = blocks.measure_corpus(docs, id_col, text_col, block_bytes)
    layout = _DedupLayout(min_length, corpus.n_blocks, crowded_anchor)
    if corpus.has_crowded_id:
        # Identical rows would all land in one block and skew it, so process one copy and replicate it.
        distinct_df = corpus.texts.groupBy("doc_id", "text").agg(
            F.count("*").alias("n_copies")
        )
        return _replicate_rows(_deduplicate_texts(distinct_df, layout))
    return _deduplicate_texts(
        corpus.texts.withColumn("n_copies", F.expr("1L")), layout
    ).drop("n_copies")


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, splitting large counts across tasks."""
    n_partitions = rows.sparkSession.sparkContext.defaultParallelism
    batch_start = F.explode(
        F.sequence(F.lit(1), "n_copies", F.lit(_REPLICATION_BATCH_ROWS))
    )
    batch_end = F.least(F.col("first") + _REPLICATION_BATCH_ROWS - 1, "n_copies")
    batches_df = rows.withColumn("first", batch_start).repartition(
        n_partitions, "doc_id", "kept", "first"
    )
    replicated_df = batches_df.withColumn(
        "copy", F.explode(F.sequence("first", batch_end))
    )
    return replicated_df.drop("n_copies", "first", "copy")


def _deduplicate_texts(texts_df: DataFrame, layout: _DedupLayout) -> DataFrame:
    """Deduplicate substrings in ``(doc_id, text, n_copies)`` rows, passing ``n_copies`` through."""

    def emit_anchor_counts(rows: pa.Table) -> pa.Table:
        block = _TextBlock(rows, layout)
        return blocks.emit_fingerprint_counts(block.number, block.anchored_runs()[2])

    def emit_segments(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _TextBlock(rows, layout).packed_pieces(replies)

    def flag_duplicates(rows: pa.Table) -> pa.Table:
        return _flag_duplicate_windows(rows, layout)

    def remove_duplicates(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _TextBlock(rows, layout).without_repeats(replies)

    # All three passes over the blocks reuse the same shuffle output.
    by_block = blocks.deal(texts_df, layout.n_buckets, "doc_id", "text")
    anchors_df = by_block.applyInArrow(emit_anchor_counts, blocks.FINGERPRINTS.schema)
    repeated_anchors_df = blocks.find_repeated_fingerprints(anchors_df)
    segments = by_block.cogroup(repeated_anchors_df.groupBy("target"))
    segments = segments.applyInArrow(emit_segments, layout.pieces.schema)
    flags_df = segments.groupBy("target").applyInArrow(
        flag_duplicates, _DUPLICATE_FLAGS_CODEC.schema
    )
    replies_df = repeated_anchors_df.unionByName(flags_df, allowMissingColumns=True)
    return by_block.cogroup(replies_df.groupBy("target")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DedupLayout:
    """Sizing parameters that must be identical across all tasks."""

    window: int
    n_buckets: int
    crowded_anchor: int

    @property
    def windows_per_piece(self) -> int:
        return min(_MAX_WINDOWS, self.window // 2 + 2, self.window)

    @property
    def piece_bytes(self) -> int:
        return 8 * math.ceil((self.window + _MAX_WINDOWS) / 8)

    @cached_property
    def pieces(self) -> blocks.PackedRecordCodec:
        return blocks.PackedRecordCodec(
            compressed="content",
            content=("u1", self.piece_bytes),
            n_windows="u1",
            lane="u1",
            owner="<i8",
            number="<u4",
        )


class _Segments(NamedTuple):
    """A batch of segments from one block.

    ``first`` holds the index of each distinct segment's first occurrence, and ``kind`` maps every
    segment to its entry in ``first``.
    """

    start: np.ndarray
    n_windows: np.ndarray
    route: np.ndarray
    owner: np.ndarray
    content: np.ndarray
    first: np.ndarray
    kind: np.ndarray


class _TextBlock:
    """A block's texts, concatenated in id order so that every pass produces the same segments."""

    def __init__(self, rows: pa.Table, layout: _DedupLayout) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self._layout = layout
        self._doc_ids = rows["doc_id"]
        self._n_copies = rows["n_copies"]
        self._owners = self._doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self._data, self._offsets = arrays.flatten_to_bytes(rows["text"])

    def anchored_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor fingerprint of every segment."""
        window = self._layout.window
        max_windows = self._layout.windows_per_piece
        n_positions = max(len(self._data) - window + 1, 0)
        is_boundary = np.zeros(len(self._data) + 1, bool)
        is_boundary[self._offsets] = is_boundary[
            np.maximum(self._offsets - window + 1, 0)
        ] = True
        anchors = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, n_positions, _HASH_CHUNK_BYTES):
            chunk = self._data[
                chunk_start : chunk_start + _HASH_CHUNK_BYTES + window - 1
            ]
            hashes = arrays.rolling_hashes(chunk, window - max_windows + 1)
            minimizers = arrays.rolling_min(hashes, max_windows)
            chunk_boundaries = is_boundary[chunk_start : chunk_start + len(minimizers)]
            chunk_boundaries |= arrays.is_run_start(minimizers)
            anchors.append(minimizers[chunk_boundaries])
        starts = np.flatnonzero(is_boundary[:n_positions])
        lengths = np.diff(starts, append=n_positions)
        lengths[starts + window > self._offsets[self._row_at(starts) + 1]] = 0
        run_idx, part_idx = arrays.expand_segment_indices(-(-lengths // max_windows))
        n_windows = np.minimum(lengths[run_idx] - part_idx * max_windows, max_windows)
        hashes = arrays.mix64(np.concatenate(anchors)[run_idx])
        fingerprints = blocks.hashes_to_fingerprints(hashes, self._layout.n_buckets)
        return starts[run_idx] + part_idx * max_windows, n_windows, fingerprints

    def packed_pieces(self, replies: pa.Table) -> pa.Table:
        """Number the distinct candidate segments and pack them for the shuffle to their buckets."""
        packed_batches, n_emitted = [], 0
        for segments in self._suspect_pieces(replies):
            first_idx = segments.first
            routing_keys = segments.route[segments.first]
            records = {
                "content": segments.content[first_idx],
                "n_windows": segments.n_windows[first_idx],
                "lane": routing_keys & 0xFF,
                "owner": segments.owner[first_idx],
                "number": n_emitted + np.arange(len(first_idx)),
            }
            packed_batches.append(
                self._layout.pieces.pack(self.number, routing_keys >> 32, records)
            )
            n_emitted += len(first_idx)
        return pa.concat_tables(packed_batches)

    def without_repeats(self, replies: pa.Table) -> pa.Table:
        """Remove the duplicate spans and return the block's result rows."""
        starts, stops = arrays.find_word_bounds(
            self._repeated_windows(replies), self._offsets
        )
        deltas = np.zeros(len(self._data) + 1, np.int16)
        deltas[starts] += 1
        deltas[stops + self._layout.window - 1] -= 1
        is_removed = np.cumsum(deltas[:-1], dtype=np.int16) > 0
        starts, stops = arrays.find_word_bounds(is_removed, self._offsets)
        span_offsets = np.searchsorted(starts, self._offsets)
        removed_before = arrays.sizes_to_offsets(stops - starts)[span_offsets]
        doc_starts = self._offsets[self._row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "end"]
        )
        retained = [
            None,
            *map(
                pa.py_buffer, (self._offsets - removed_before, self._data[~is_removed])
            ),
        ]
        retained = pa.Array.from_buffers(
            pa.large_binary(), len(self._doc_ids), retained
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_bytes": np.diff(self._offsets),
                "n_removed": np.diff(removed_before),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": retained.cast(pa.binary()),
                "n_copies": self._n_copies,
            }
        )

    def _repeated_windows(self, replies: pa.Table) -> np.ndarray:
        """Return a mask of the byte positions whose window also occurs in an earlier document."""
        flag_records = _DUPLICATE_FLAGS_CODEC.unpack(replies)
        is_duplicate = np.zeros(len(self._data), bool)
        n_emitted = 0
        for segments in self._suspect_pieces(replies):
            local_idx = flag_records["number"].astype(np.int64) - n_emitted
            in_batch = (local_idx >= 0) & (local_idx < len(segments.first))
            group_flags = np.zeros((len(segments.first), _MAX_WINDOWS), bool)
            packed_flags = flag_records["repeated_windows"][in_batch]
            group_flags[local_idx[in_batch]] = np.unpackbits(
                packed_flags, axis=1, count=_MAX_WINDOWS
            )
            window_flags = group_flags[segments.kind]
            is_later_copy = (
                segments.owner > segments.owner[segments.first][segments.kind]
            )
            window_flags[is_later_copy] = _prefix_mask(
                segments.n_windows[is_later_copy], _MAX_WINDOWS
            )
            is_duplicate[
                (segments.start[:, None] + np.arange(_MAX_WINDOWS))[window_flags]
            ] = True
            n_emitted += len(segments.first)
        return is_duplicate

    def _suspect_pieces(self, replies: pa.Table) -> Iterator[_Segments]:
        """Yield one or more batches of candidate segments, i.e. those whose anchor is not unique."""
        layout = self._layout
        starts, n_windows, anchors = self.anchored_runs()
        counts = blocks.FingerprintCounts(replies).of(anchors)
        is_skewed = counts > layout.crowded_anchor
        n_parts = np.where(is_skewed, n_windows, counts > 1)
        padded = np.append(self._data, np.zeros(layout.piece_bytes, np.uint8))
        for batch in list(arrays.chunk_slices(n_parts, _GATHER_BATCH_SIZE)) or [
            slice(0, 0)
        ]:
            run_idx, part_idx = arrays.expand_segment_indices(n_parts[batch])
            run_idx += batch.start
            start = starts[run_idx] + part_idx
            is_split = is_skewed[run_idx]
            window_counts = np.where(is_split, 1, n_windows[run_idx])
            content = sliding_window_view(padded, layout.piece_bytes)[start]
            content *= _prefix_mask(
                window_counts + layout.window - 1, layout.piece_bytes
            )
            routing_keys = anchors[run_idx]
            routing_keys[is_split] = blocks.hashes_to_fingerprints(
                _hash_rows(content[is_split]), layout.n_buckets
            )
            doc_ids = self._owners[self._row_at(start)]
            yield _Segments(
                start,
                window_counts,
                routing_keys,
                doc_ids,
                content,
                *_factorize_rows(content, window_counts),
            )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, side="right") - 1


def _flag_duplicate_windows(rows: pa.Table, layout: _DedupLayout) -> pa.Table:
    """For each segment in a bucket, flag the windows that also occur in a document with a lower id."""
    segments = layout.pieces.unpack(rows)
    lengths = segments["n_windows"].astype(np.int64) + layout.window - 1
    n_batches = min(math.ceil(lengths.sum() / _MERGE_BATCH_BYTES), 255)
    batch_ids = segments["lane"] % n_batches
    packed_flags = np.zeros((len(lengths), math.ceil(_MAX_WINDOWS / 8)), np.uint8)
    for batch_id in np.unique(batch_ids):
        members = np.flatnonzero(batch_ids == batch_id)
        members = members[np.argsort(segments["owner"][members])]
        first_idx, group_ids = _factorize_rows(
            segments["content"][members], lengths[members]
        )
        distinct_idx = members[first_idx]
        symbols = segments["content"][distinct_idx].astype(np.uint16) + 1
        symbols[np.arange(len(distinct_idx)), lengths[distinct_idx]] = bwt.END_SYMBOL
        text = symbols[_prefix_mask(lengths[distinct_idx] + 1, layout.piece_bytes)]
        min_doc_ids = bwt.find_min_owners(
            text, segments["owner"][distinct_idx], layout.window
        )
        positions = arrays.sizes_to_offsets(lengths[distinct_idx] + 1)[
            group_ids, None
        ] + np.arange(_MAX_WINDOWS)
        is_duplicate = (
            min_doc_ids.take(positions, mode="clip") < segments["owner"][members, None]
        )
        is_valid_window = _prefix_mask(segments["n_windows"][members], _MAX_WINDOWS)
        packed_flags[members] = np.packbits(is_duplicate & is_valid_window, axis=1)
    has_duplicates = packed_flags.any(axis=1)
    records = {
        "number": segments["number"][has_duplicates],
        "repeated_windows": packed_flags[has_duplicates],
    }
    return _DUPLICATE_FLAGS_CODEC.pack(
        rows["target"][0].as_py(), segments["origin"][has_duplicates], records
    )


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean matrix of ``width`` columns with the first ``counts[i]`` set in row i."""
    return np.arange(width, dtype=np.int16) < counts.astype(np.int16)[:, None]


def _hash_rows(content: np.ndarray) -> np.ndarray:
    words = content.view(np.uint64)
    return arrays.mix64(
        (words ^ words >> 29) @ (arrays.mix64(np.arange(words.shape[1])) | 1)
    )


def _factorize_rows(
    content: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows and return each group's first row index and each row's group id.

    Hashes are only used to sort identical rows together; equality is checked on the content.
    """
    index_bits = len(content).bit_length()
    sort_keys = _hash_rows(content) << index_bits | np.arange(
        len(content), dtype=np.uint64
    )
    order = (np.sort(sort_keys) & (1 << index_bits) - 1).astype(np.int64)
    sorted_rows = content.view(np.uint64)[order]
    is_group_start = arrays.is_run_start(lengths[order])
    is_group_start[1:] |= (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)
    group_ids = np.empty(len(content), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids

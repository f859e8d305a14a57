"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

See Holt and McMillan, "Merging of Multi-String BWTs with Applications", Bioinformatics 2014, and
Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm", SPIRE 2017. Suffixes are
sorted only within a shard. The merge reads only the BWTs: after pass h, the interleave orders all
suffixes by their first h symbols, and adjacent suffixes separated by pass h + 1 have a longest
common prefix (LCP) of exactly h.

A text is an array of symbols in which each string is terminated by ``END_SYMBOL``, the smallest
symbol. Terminators are treated as distinct, so no common prefix extends past the end of a string.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import sizes_to_offsets, chunk_slices, is_run_start

END_SYMBOL = 0

# Keep this below 2**16 so that three ranks and a position fit in one 64-bit sort key.
SHARD_SYMBOLS = 65_000


class MergedBwt(NamedTuple):
    """Row indices into the concatenated BWTs in sorted suffix order, and the LCP length of each
    suffix with its predecessor."""

    interleave: np.ndarray
    common_prefix: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard using generalized prefix doubling."""
    n_terminators = np.count_nonzero(text == END_SYMBOL)
    rank = text.astype(np.uint64) + np.uint64(n_terminators)
    rank[text == END_SYMBOL] = np.arange(n_terminators)
    bits = max(len(text), int(rank.max())).bit_length()
    ranks_per_key = 64 // bits - 1
    if ranks_per_key < 2:
        raise ValueError("A shard must have fewer than 2**21 symbols")
    positions = np.arange(len(text), dtype=np.uint64)
    prefix_length = 1
    while True:
        keys = positions.copy()
        for slot in range(ranks_per_key):
            shifted_rank = rank[slot * prefix_length :]
            keys[: len(shifted_rank)] |= shifted_rank << bits * (ranks_per_key - slot)
        keys.sort()
        order = (keys & (1 << bits) - 1).astype(np.int64)
        is_new_rank = is_run_start(keys >> bits)
        if is_new_rank.all():
            return order
        rank[order] = np.cumsum(is_new_rank)
        prefix_length *= ranks_per_key


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Merge BWTs, refining the interleave until suffixes are sorted to ``depth`` symbols.

    A block contains the suffixes that compare equal so far. It can split only if the block of the
    suffixes one symbol shorter split in the previous pass, so all other rows are skipped.
    """
    symbols = np.concatenate(bwts)
    lf_mapping = _compute_lf_mapping(bwts)
    order = np.argsort(symbols, kind="stable")
    rows, first_symbol = lf_mapping[order], symbols[order]
    is_start = is_run_start(first_symbol) | (first_symbol == END_SYMBOL)
    interleave = rows.copy()
    lcp = np.where(is_start, 0, depth).astype(np.int32)
    all_indices = np.arange(len(rows), dtype=np.int32)
    block = np.maximum.accumulate(all_indices * is_start)
    block_by_row = np.empty_like(block)

    for prefix_length in range(1, depth):
        block_by_row[rows] = block
        prev_symbol = symbols.take(rows)
        order = np.argsort(prev_symbol, kind="stable")[
            np.count_nonzero(prev_symbol == END_SYMBOL) :
        ]
        rows = lf_mapping.take(rows.take(order))
        old_block = block_by_row.take(rows)
        is_start = is_run_start(old_block)
        is_split = is_run_start(block.take(order)) & ~is_start
        if not is_split.any():
            break
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(rows))
        changed = np.flatnonzero(
            np.repeat(np.logical_or.reduceat(is_split, starts), sizes)
        )
        rows, old_block, is_start, is_split = (
            x.take(changed) for x in (rows, old_block, is_start, is_split)
        )
        indices = all_indices[: len(rows)]
        positions = old_block + indices - np.maximum.accumulate(indices * is_start)
        interleave[positions] = rows
        lcp[positions[is_split]] = prefix_length
        block = np.maximum.accumulate(positions * (is_start | is_split))
    return MergedBwt(interleave, lcp)


def find_min_owners(
    text: np.ndarray,
    owners: np.ndarray,
    length: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """Return, per position, the minimum owner of any string containing the next ``length`` symbols.

    ``owners`` has one entry per string. Equal substrings form an interval in merged suffix order.
    """
    sizes = np.diff(np.flatnonzero(text == END_SYMBOL), prepend=-1)
    offsets = sizes_to_offsets(sizes)
    bwts, positions = [], []
    for shard_slice in chunk_slices(sizes, shard_symbols):
        shard = text[offsets[shard_slice.start] : offsets[shard_slice.stop]]
        suffix_array = build_suffix_array(shard)
        bwts.append(shard[suffix_array - 1])
        positions.append(suffix_array + offsets[shard_slice.start])
    merged = merge_bwts(bwts, length)
    merged_suffix_array = np.concatenate(positions)[merged.interleave]
    interval_starts = np.flatnonzero(merged.common_prefix < length)
    min_owners = np.repeat(owners, sizes)
    interval_mins = np.minimum.reduceat(
        min_owners[merged_suffix_array], interval_starts
    )
    min_owners[merged_suffix_array] = np.repeat(
        interval_mins, np.diff(interval_starts, append=len(text))
    )
    return min_owners


def _compute_lf_mapping(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row in the same shard whose suffix starts one symbol earlier."""
    offsets = sizes_to_offsets(np.array([len(bwt) for bwt in bwts]))
    lf_mapping = np.empty(offsets[-1], np.int64)
    for bwt, offset in zip(bwts, offsets[:-1], strict=True):
        lf_mapping[offset + np.argsort(bwt, kind="stable")] = offset + np.arange(
            len(bwt)
        )
    return lf_mapping

"""NumPy helpers for vectorized text processing within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Hash this many values at a time so that temporary arrays stay small and fit in the CPU cache.
_CACHE_CHUNK_SIZE = 1 << 15


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must be non-null."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield ``texts`` in chunks of at most ``max_bytes``; an oversized text gets its own chunk."""
    for chunk in chunk_slices(np.diff(flatten_to_bytes(texts)[1]), max_bytes):
        yield texts[chunk]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and position in that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - sizes_to_offsets(sizes)[segment_idx],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty ``data[start:stop]``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _CACHE_CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CACHE_CHUNK_SIZE)
        lengths = stops[chunk] - starts[chunk]
        n_qwords = (lengths + 7) >> 3
        span_idx, qword_idx = expand_segment_indices(n_qwords)
        remaining = (lengths[span_idx] - 8 * qword_idx).astype(np.uint64)
        qwords = uint64_view[starts[chunk][span_idx] + 8 * qword_idx] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        hashes[chunk] = np.add.reduceat(
            mix64(qwords + remaining * _MIX_1), sizes_to_offsets(n_qwords)[:-1]
        )
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values."""
    hashes = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for chunk_start in range(0, len(hashes), _CACHE_CHUNK_SIZE):
        chunk = values[chunk_start : chunk_start + _CACHE_CHUNK_SIZE + width - 1]
        hashes[chunk_start : chunk_start + _CACHE_CHUNK_SIZE] = _hash_by_doubling(
            chunk, width
        )
    return hashes


def _hash_by_doubling(values: np.ndarray, width: int) -> np.ndarray:
    base_hashes = values.astype(np.uint64)
    hashes, current_width = base_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(_GOLDEN_RATIO_64, current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = (
                hashes[:-1] * np.uint64(_GOLDEN_RATIO_64) + base_hashes[current_width:]
            )
            current_width += 1
    return hashes * _MIX_1


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_word_bounds(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop index of each run of word bytes, splitting runs at ``offsets``."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Return ``data`` with ASCII letters lowercased."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)

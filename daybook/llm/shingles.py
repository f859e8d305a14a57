"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm import arrays


class PackedSets(NamedTuple):
    """Sorted sets stored in one flat array: set i is ``elements[offsets[i]:offsets[i + 1]]``."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [
            self.elements[start:stop]
            for start, stop in zip(bounds, bounds[1:], strict=False)
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> PackedSets:
    """Return the distinct hashed ``width``-word shingles of each text.

    A text with fewer words produces a single shingle, or none if it has no words. Words are split
    on ASCII whitespace, and ASCII letters are lowercased.
    """
    data, offsets = arrays.flatten_to_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, stops = arrays.find_word_bounds(~is_space, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that shingles never span texts and a short text still fills one shingle.
    padded_offsets = arrays.sizes_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    text_idx, word_idx = arrays.expand_segment_indices(n_words)
    word_hashes[padded_offsets[text_idx] + word_idx] = arrays.hash_spans(
        arrays.ascii_lower(data), starts, stops
    )
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_idx, shingle_idx = arrays.expand_segment_indices(n_shingles)
    hashes = arrays.mix64(
        arrays.rolling_hashes(word_hashes, width)[
            padded_offsets[text_idx] + shingle_idx
        ]
    )

    multisets = PackedSets(hashes, arrays.sizes_to_offsets(n_shingles))
    for elements in multisets.each():
        elements.sort()
    is_first = arrays.is_run_start(hashes) | (shingle_idx == 0)
    return PackedSets(
        hashes[is_first], arrays.sizes_to_offsets(is_first)[multisets.offsets]
    )

"""PartEnum signatures: sets that meet the similarity threshold are guaranteed to share one.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006. For two sets with
Jaccard similarity t, the symmetric difference is at most (1 - t) / (1 + t) of their total size.
Sizes are bucketed into bands, and a pair is compared in the band of its larger set. Each band
partitions the element domain into groups, and each group into parts. Every subset that omits one
part yields a signature, the hash of its elements. Invalidating all of a group's signatures thus
takes two differences, and a band has more than half as many groups as the allowed differences.

Only a prefix of the signatures is needed. A set selects them in ascending corpus frequency, and
stops once invalidating all selected signatures would exceed its difference budget. The rarest
signature that two similar sets share is then selected by both, while boilerplate usually is not.

Empty signatures would match unrelated sets and are never used. If two similar sets share no other
signature, both exhaust their signatures within budget and fall back to also using their elements.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from daybook.llm import arrays
from daybook.llm.shingles import PackedSets

_PARTS = 3
_ELEMENTS_PER_GROUP = 4.5
_SPARE_GROUPS = 4
_MIN_SIZE_BAND = 4


class CandidateSignatures(NamedTuple):
    """Signatures that sets may share with similar sets, sorted by ``owner`` (the set index).

    ``rarity`` has one value per set. It is lowest for the most typical member of a cluster.
    """

    owner: np.ndarray
    signature: np.ndarray
    rarity: np.ndarray


@dataclass(frozen=True)
class Signatures:
    """All signatures for a batch of sets. An entry is a (set, band) pair with one row per group."""

    sets: PackedSets
    entry_owner: np.ndarray
    entry_allowance: np.ndarray
    group_entry: np.ndarray
    hashes: np.ndarray
    is_usable: np.ndarray

    @classmethod
    def of(cls, sets: PackedSets, threshold: Fraction) -> Signatures:
        """Compute the signatures of ``sets``. Band b covers sizes in (2**(b - 1), 2**b]."""
        sizes = sets.sizes
        max_match_size = sizes * threshold.denominator // threshold.numerator
        base_band = _get_size_band(sizes)
        owner, band_offset = arrays.expand_segment_indices(
            (_get_size_band(max_match_size) - base_band + 1) * (sizes > 0)
        )
        band_max_size = 1 << base_band[owner] + band_offset
        max_diff_ratio = (1 - threshold) / (1 + threshold)
        total_sizes = sizes[owner] + np.minimum(max_match_size[owner], band_max_size)
        diff_budget = (
            total_sizes * max_diff_ratio.numerator // max_diff_ratio.denominator
        )
        groups_per_element = max(1 / _ELEMENTS_PER_GROUP, 1.5 * float(max_diff_ratio))
        n_groups = (band_max_size * groups_per_element).astype(np.int64) + _SPARE_GROUPS

        # Parts are hash ranges, so the elements of a part are contiguous in a sorted set.
        entry, position = arrays.expand_segment_indices(sizes[owner])
        elements = sets.elements[sets.offsets[owner][entry] + position]
        part_offsets = _PARTS * arrays.sizes_to_offsets(n_groups)
        part = (elements >> 32).astype(np.int64) * (_PARTS * n_groups)[entry] >> 32
        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_sums, part_offsets[entry] + part, elements)
        part_sums = part_sums.reshape(-1, _PARTS).T

        subset_sums = sum(part_sums) - part_sums
        group_entry = np.repeat(np.arange(len(owner)), n_groups)
        salt = (band_max_size[group_entry] + np.arange(_PARTS)[:, None]).astype(
            np.uint64
        )
        hashes = arrays.mix64(subset_sums + salt)
        return cls(sets, owner, diff_budget, group_entry, hashes, subset_sums != 0)

    def usable(self) -> np.ndarray:
        """Return the signatures that cover at least one element."""
        return self.hashes[self.is_usable]

    def listed(self, occurrences: np.ndarray) -> CandidateSignatures:
        """Select the rarest of ``usable()`` by ``occurrences``, omitting those that occur once."""
        counts = np.zeros(self.hashes.shape, np.int64)
        counts[self.is_usable] = occurrences
        remaining_budget = self.entry_allowance - self._cost_to_spoil(counts == 1)

        subset, group = np.nonzero(
            self.is_usable & (remaining_budget >= 0)[self.group_entry]
        )
        entry = self.group_entry[group]
        count = counts[subset, group]
        hashes = self.hashes[subset, group]
        order = np.lexsort((hashes, entry << 32 | count))
        rank = np.full(self.hashes.shape, len(order))
        rank[subset[order], group[order]] = np.arange(len(order))
        # One difference invalidates all but the last of a group's signatures; the last takes two.
        cost = np.zeros(len(order) + 1, np.int64)
        cost[rank.min(axis=0)] = cost[rank.max(axis=0)] = 1
        entry = entry[order]
        count = count[order]
        hashes = hashes[order]
        cumulative_cost = arrays.sizes_to_offsets(cost)[: len(order)]
        starts, lengths = arrays.find_runs(entry)
        cumulative_cost -= np.repeat(cumulative_cost[starts], lengths)
        is_selected = (cumulative_cost <= self.entry_allowance[entry]) & (count > 1)

        sizes = self.sets.sizes
        can_invalidate_all = self._cost_to_spoil(self.is_usable) <= self.entry_allowance
        needs_fallback = (
            np.bincount(self.entry_owner, can_invalidate_all, len(sizes)) > 0
        )
        set_index = self.entry_owner[entry]
        owner = np.append(
            set_index[is_selected],
            arrays.expand_segment_indices(sizes * needs_fallback)[0],
        )
        signature = np.append(
            hashes[is_selected], self.sets.elements[np.repeat(needs_fallback, sizes)]
        )
        owner_order = np.argsort(owner, kind="stable")
        n_signatures = np.maximum(np.bincount(set_index, minlength=len(sizes)), 1)
        rarity = np.bincount(set_index, 1 / count, len(sizes)) / n_signatures
        return CandidateSignatures(owner[owner_order], signature[owner_order], rarity)

    def _cost_to_spoil(self, mask: np.ndarray) -> np.ndarray:
        """Return, per entry, the fewest differences that invalidate all signatures in ``mask``."""
        group_costs = mask.any(axis=0).astype(np.int64) + mask.all(axis=0)
        return np.bincount(self.group_entry, group_costs, len(self.entry_owner))


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_SIZE_BAND).astype(np.int64)

"""Pigeonhole signatures for exact Jaccard joins (Deng, Li, Wen and Feng, 2015).

Similar sets have a symmetric difference of at most d members. Sets are grouped into size bands, and
each band hash-partitions the universe into its own number of segments. A set is indexed by its
subset in each segment and by every 1-deletion of that subset (the subset with one member removed).

Each set then allocates d + 1 probe steps across its segments. The first step on a segment finds
sets with an identical subset; a second also finds those whose subset differs by one member. A set
that matches no probe differs in more than d members. No allocation produces false negatives, so
each set uses the one with the shortest inverted lists.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from rulescope.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    splitmix64,
    segment_sums,
)
from rulescope.llm.shingles import RaggedSets

# Maps signatures to inverted list lengths: (sets with it as a full subset, as a 1-deletion).
ListLengths = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_HALF_WORD_BITS = np.uint64(32)
_MAX_COST = 2**32 - 1


class Keys(NamedTuple):
    """Inverted index keys paired with set IDs. Deletions are indexed by their bitwise NOT."""

    keys: np.ndarray
    sets: np.ndarray

    @classmethod
    def by_set(cls, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> "Keys":
        """Filter each (keys, set IDs, mask) tuple by its mask, then concatenate and sort by set."""
        keys = np.concatenate([keys[mask] for keys, _, mask in parts])
        set_ids = np.concatenate([set_ids[mask] for _, set_ids, mask in parts])
        order = np.argsort(set_ids, kind="stable")
        return cls(keys[order], set_ids[order])


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. ``visit_*`` arrays have one entry per (set, band) pair."""

    visit_sets: np.ndarray
    visit_steps: np.ndarray
    visit_segments: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray
    deletion_segments: np.ndarray

    @classmethod
    def of(cls, sets: RaggedSets, threshold: Fraction) -> "Signatures":
        """Compute signatures for sets of 64-bit hashes. Pairs match in the smaller set's band."""
        min_candidate_sizes = -(
            -sets.sizes * threshold.numerator // threshold.denominator
        )
        band_counts = np.where(
            sets.sizes > 0,
            _size_band(sets.sizes) - _size_band(min_candidate_sizes) + 1,
            0,
        )
        set_ids = lengths_to_segment_ids(band_counts)
        bands = ragged_range(_size_band(min_candidate_sizes), band_counts)
        sizes = sets.sizes[set_ids]
        band_max_sizes = (1 << bands) - 1
        max_candidate_sizes = np.where(
            sizes > band_max_sizes,
            band_max_sizes,
            _max_candidate_size(sizes, threshold),
        )
        steps = _max_symmetric_difference(sizes, max_candidate_sizes, threshold) + 1
        band_max_candidate_sizes = _max_candidate_size(band_max_sizes, threshold)
        segment_counts = (
            _max_symmetric_difference(
                band_max_sizes, band_max_candidate_sizes, threshold
            )
            + 1
        )

        members = sets.members[
            ragged_range(lengths_to_offsets(sets.sizes)[set_ids], sizes)
        ]
        num_buckets = np.repeat(segment_counts.astype(np.uint64), sizes)
        segment_ids = (
            ((members >> _HALF_WORD_BITS) * num_buckets) >> _HALF_WORD_BITS
        ).view(np.int64)
        segment_ids += np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes)
        # A subset's signature is the sum of its members plus a hash of its band and segment.
        subsets = splitmix64(ragged_range(bands << 48, segment_counts))
        np.add.at(subsets, segment_ids, members)
        return cls(
            set_ids,
            steps,
            segment_counts,
            subsets,
            subsets[segment_ids] - members,
            segment_ids,
        )

    def lacking_free_steps(self, is_unique: np.ndarray) -> np.ndarray:
        """Return the IDs of sets that have fewer subsets unique to them than probe steps."""
        unique_counts = segment_sums(is_unique, lengths_to_offsets(self.visit_segments))
        return self.visit_sets[unique_counts < self.visit_steps]

    def allocate(self, list_lengths: ListLengths) -> tuple[Keys, Keys]:
        """Return the keys that each set probes and the keys under which it is indexed.

        ``list_lengths`` must include these sets. Keys that cannot match another set are omitted.
        """
        exact_counts, superset_counts = list_lengths(self.subsets)
        deletion_counts, _ = list_lengths(self.deletions)
        segment_deletion_counts = np.bincount(
            self.deletion_segments, deletion_counts, len(self.subsets)
        )
        exact_cost = np.maximum(exact_counts.astype(np.int64) - 1, 0)
        steps = self._cheapest_steps(
            exact_cost, superset_counts + segment_deletion_counts.astype(np.int64)
        )

        set_ids = np.repeat(self.visit_sets, self.visit_segments)
        matched_indices = np.flatnonzero(deletion_counts)
        deletions = self.deletions[matched_indices]
        segment_ids = self.deletion_segments[matched_indices]
        probe_keys = Keys.by_set(
            (self.subsets, set_ids, (steps >= 1) & (exact_cost > 0)),
            (~self.subsets, set_ids, (steps == 2) & (superset_counts > 0)),
            (deletions, set_ids[segment_ids], steps[segment_ids] == 2),
        )
        index_keys = Keys.by_set(
            (self.subsets, set_ids, (exact_cost > 0) | (superset_counts > 0)),
            (~deletions, set_ids[segment_ids], np.ones(len(matched_indices), bool)),
        )
        return probe_keys, index_keys

    def _cheapest_steps(
        self, exact_cost: np.ndarray, deletion_cost: np.ndarray
    ) -> np.ndarray:
        """Return the steps per segment, greedily choosing the cheapest for each (set, band)."""
        costs = np.column_stack(
            [exact_cost, np.maximum(exact_cost, deletion_cost)]
        ).ravel()
        option_counts = 2 * self.visit_segments
        sort_keys = (lengths_to_segment_ids(option_counts) << 32) | np.minimum(
            costs, _MAX_COST
        )
        order = np.argsort(sort_keys, kind="stable")
        selected = order[
            ragged_range(lengths_to_offsets(option_counts)[:-1], self.visit_steps)
        ]
        return np.bincount(selected // 2, minlength=len(exact_cost))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _max_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes * threshold.denominator // threshold.numerator


def _max_symmetric_difference(
    sizes: np.ndarray, candidate_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return (sizes + candidate_sizes) * ratio.numerator // ratio.denominator

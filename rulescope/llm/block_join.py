"""Exact Jaccard similarity join over a size-bounded block of documents within a single task."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescope.llm.arrays import (
    dense_ids,
    lengths_to_offsets,
    ragged_range,
    find_runs,
    splitmix64,
)
from rulescope.llm.shingles import RaggedSets, encode_shingles
from rulescope.llm.signatures import Keys, Signatures


def link_block(block: pa.Table, shingle_size: int, threshold: Fraction) -> pa.Table:
    """Link each document (``node``) to the minimum ID (``root``) of its component in the block.

    The block has ``doc_id``, ``text`` and the current ``component_id``. Candidate pairs are
    verified on words rather than hashes, and skipped if already connected. The result always has
    fewer rows than the block, regardless of the number of similar pairs.
    """
    sets = encode_shingles(block["text"].combine_chunks(), shingle_size)
    verifier = _OverlapVerifier(sets, threshold)
    components = dense_ids(block["component_id"].to_numpy())
    for query_idx, candidates in _generate_candidates(sets, threshold):
        matches = verifier.similar(
            query_idx, candidates[components[candidates] != components[query_idx]]
        )
        if len(matches):
            should_merge = np.zeros(len(block), bool)
            should_merge[components[matches]] = True
            components[should_merge[components]] = components[query_idx]

    doc_ids = block["doc_id"].to_numpy()
    roots = np.full(len(block), doc_ids.max())
    np.minimum.at(roots, components, doc_ids)
    is_non_root = doc_ids != roots[components]
    return pa.table(
        {"node": doc_ids[is_non_root], "root": roots[components][is_non_root]}
    )


def count_block_links(
    block: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Return each text's ``digest`` and its number of matches (``n_links``) in the paired partition.

    The block contains deduplicated texts, each representing ``copies`` rows. A text appears once
    for each pairing of its partition of a class (``part``) with a partition to compare (``meets``).
    Its exact duplicates are counted when its partition is paired with itself.
    """
    sets = encode_shingles(block["text"].combine_chunks(), shingle_size)
    verifier = _OverlapVerifier(sets, threshold)
    partition, paired_partition, copies = (
        block[name].to_numpy() for name in ("part", "meets", "copies")
    )
    link_counts = np.where(partition == paired_partition, copies - 1, 0)
    for query_idx, candidates in _generate_candidates(sets, threshold):
        is_paired = (partition[candidates] == paired_partition[query_idx]) & (
            paired_partition[candidates] == partition[query_idx]
        )
        matches = verifier.similar(query_idx, candidates[is_paired])
        link_counts[query_idx] += copies[matches].sum()
        link_counts[matches] += copies[query_idx]
    return pa.table({"digest": block["digest"], "n_links": link_counts})


def _generate_candidates(
    sets: RaggedSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index and the higher-indexed candidates in the posting lists it probes.

    Similar sets always retrieve each other, so checking only higher indices is sufficient.
    """
    probes, postings = _allocate_local_probes(
        RaggedSets(splitmix64(sets.members), sets.sizes), threshold
    )
    order = np.argsort(postings.keys)
    keys = postings.keys[order]
    set_ids = postings.sets[order]
    posting_starts = np.searchsorted(keys, probes.keys)
    posting_lengths = np.searchsorted(keys, probes.keys, "right") - posting_starts
    for start, count in zip(*find_runs(probes.sets)):
        query_idx = probes.sets[start]
        probe_slice = slice(start, start + count)
        is_candidate = np.zeros(len(sets.sizes), bool)
        is_candidate[
            set_ids[
                ragged_range(posting_starts[probe_slice], posting_lengths[probe_slice])
            ]
        ] = True
        yield query_idx, query_idx + 1 + is_candidate[query_idx + 1 :].nonzero()[0]


def _allocate_local_probes(sets: RaggedSets, threshold: Fraction) -> tuple[Keys, Keys]:
    """Allocate probes using posting list lengths computed from these sets only."""
    signatures = Signatures.of(sets, threshold)
    unique_keys = pc.unique(pa.array(signatures.subsets))

    def encode_keys(keys: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(pa.array(keys), unique_keys)
            .fill_null(len(unique_keys))
            .to_numpy()
        )

    subset_counts = np.bincount(
        encode_keys(signatures.subsets), minlength=len(unique_keys) + 1
    )
    deletion_counts = np.bincount(
        encode_keys(signatures.deletions), minlength=len(unique_keys) + 1
    )

    def get_posting_lengths(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_ids = encode_keys(keys)
        return subset_counts[key_ids], deletion_counts[key_ids]

    return signatures.allocate(get_posting_lengths)


class _OverlapVerifier:
    """Verifies candidates by computing their exact intersection sizes with a query set."""

    def __init__(self, sets: RaggedSets, threshold: Fraction):
        self._members, self._sizes, self._offsets = *sets, lengths_to_offsets(
            sets.sizes
        )
        self._threshold = threshold
        self._is_own = np.zeros(len(sets.members), bool)

    def similar(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the query set meets the threshold."""
        if not len(candidates):
            return candidates
        members = self._members[self._offsets[query_idx] : self._offsets[query_idx + 1]]
        sizes = self._sizes[candidates]
        self._is_own[members] = True
        is_shared = self._is_own[
            self._members[ragged_range(self._offsets[candidates], sizes)]
        ]
        self._is_own[members] = False
        intersections = np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1])
        unions = len(members) + sizes - intersections
        return candidates[
            intersections * self._threshold.denominator
            >= unions * self._threshold.numerator
        ]

"""Shared BPE utilities: the pre-tokenization pattern and a merge rank lookup by token id pair."""

import numpy as np

from rulescope.llm.arrays import ragged_range

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = np.iinfo(np.int32).max
NO_SYMBOL = -1


class PairRanks:
    """Lookup table of BPE merge ranks, built from (left id, right id, rank) tuples."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        order = np.argsort(_keys(left, right))
        self._keys = np.append(_keys(left, right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], NO_MERGE).astype(np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or ``NO_MERGE`` if absent, e.g. when an id is ``NO_SYMBOL``."""
        keys = _keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)


def drop_overlapping_pairs(
    positions: np.ndarray, next_positions: np.ndarray
) -> np.ndarray:
    """Keep every other pair, from the left, in each run of sorted overlapping pairs ("aaaa")."""
    overlaps_next = next_positions[:-1] == positions[1:]
    if not overlaps_next.any():
        return positions
    run_starts = np.flatnonzero(np.append(True, ~overlaps_next))
    return positions[
        ragged_range(0, np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right

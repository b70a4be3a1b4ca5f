"""Cover trees and dual-tree maximum inner product search.

The node-pair bound comes from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
Leaves hold many points, so pairs that cannot be pruned are scored by matrix multiplication.
"""

from dataclasses import dataclass, field

import numpy as np

from rulescope.llm.arrays import lengths_to_offsets, ragged_range, find_runs

LEAF_SIZE = 96

# Covering radii shrink by this factor at each level. In high dimensions that can require nearly
# one child per point, so the number of children is capped and such a level takes several splits.
_BASE = 1.3
_MAX_CHILDREN = 16
_ROUNDING_MARGIN = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_HIGHEST_SCORE = np.iinfo(np.int64).max


@dataclass
class Node:
    """A bounding ball, centred on one of the points, that covers a slice of ``rows`` in tree order."""

    centre: np.ndarray
    radius: float
    rows: slice
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))

    def highest_product(self, other: "Node") -> float:
        """Return an upper bound on the inner product of a point in this node and one in ``other``."""
        max_norm_product = (self.norm + self.radius) * (other.norm + other.radius)
        slack = max_norm_product - self.norm * other.norm
        return (
            float(self.centre.dot(other.centre))
            + slack
            + _ROUNDING_MARGIN * max_norm_product
        )


class CoverTree:
    """A cover tree over one or more points. A node's first child shares its centre, its children
    cover all its points, and their centres are further apart than any of their radii.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        points = points.astype(np.float64)
        self.order = np.arange(len(points))
        radius = float(_euclidean_distances(points, points[0]).max())
        self.root = Node(points[0], radius, slice(0, len(points)))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.rows.stop - node.rows.start > leaf_size:
                node.children = self._split(node, points[self.order[node.rows]])
                stack += node.children

    def _split(self, node: Node, points: np.ndarray) -> list[Node]:
        """Split a node into children, choosing their centres by farthest-first traversal.

        Stops when all points are covered at the next smaller radius, or at ``_MAX_CHILDREN``.
        """
        centres = [node.centre]
        labels = np.zeros(len(points), np.intp)
        distances = _euclidean_distances(points, node.centre)
        while len(centres) < _MAX_CHILDREN and distances.max() > node.radius / _BASE:
            centres.append(points[distances.argmax()].copy())
            new_distances = _euclidean_distances(points, centres[-1])
            labels[new_distances < distances] = len(centres) - 1
            distances = np.minimum(distances, new_distances)
        if len(centres) == 1:
            # Distance cannot separate duplicate points, so split them in half to keep leaves small.
            centres.append(node.centre)
            labels[len(points) // 2 :] = 1

        self.order[node.rows] = self.order[node.rows][np.argsort(labels, kind="stable")]
        bounds = (node.rows.start + lengths_to_offsets(np.bincount(labels))).tolist()
        return [
            Node(
                centre,
                float(distances[labels == child].max()),
                slice(*bounds[child : child + 2]),
            )
            for child, centre in enumerate(centres)
        ]


class DualTreeSearch:
    """Top-``k`` inner product search for each query, with ties broken by the smaller data id.

    Vectors are rows of integers. ``skip_own_id`` excludes data with the same id as the query.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
        skip_own_id: bool = True,
        leaf_size: int = LEAF_SIZE,
    ):
        query_tree = CoverTree(queries, leaf_size)
        data_tree = CoverTree(data, leaf_size)
        self._roots = query_tree.root, data_tree.root
        self._query_ids = query_ids[query_tree.order]
        self._queries = queries[query_tree.order]
        self._data_ids = data_ids[data_tree.order]
        self._data = data[data_tree.order]
        self._k, self._skip_own_id = k, skip_own_id
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.full((len(queries), k), _NO_SCORE)
        max_norm_product = np.prod([root.norm + root.radius for root in self._roots])
        self._exact_in_doubles = max_norm_product < 2**52
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, data id and score of every hit."""
        stack = [(np.inf, *self._roots)]
        while stack:
            bound, query_node, data_node = stack.pop()
            threshold = self._worst_kth_score(query_node)
            if bound < threshold:
                continue
            if query_node.children and (
                query_node.radius >= data_node.radius or not data_node.children
            ):
                stack += [
                    (child.highest_product(data_node), child, data_node)
                    for child in query_node.children
                ]
                continue
            candidates = [
                (query_node.highest_product(child), child)
                for child in data_node.children or [data_node]
            ]
            leaves = []
            # Push the highest bound last to visit it first, so scores rise early and prune more.
            for bound, child in sorted(candidates, key=lambda entry: entry[0]):
                if bound < threshold:
                    continue
                if child.children:
                    stack.append((bound, query_node, child))
                else:
                    leaves.append(child)
            self._descend_queries(query_node, leaves)
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return self._query_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def _descend_queries(self, query_node: Node, leaves: list[Node]) -> None:
        """Score a batch of sibling data leaves against a query subtree, pruning at each level."""
        stack = [(query_node, leaves)]
        while stack:
            node, leaves = stack.pop()
            if leaves and not node.children:
                self._score(node.rows, np.r_[tuple(leaf.rows for leaf in leaves)])
            for child in node.children if leaves else []:
                threshold = self._worst_kth_score(child)
                stack.append(
                    (
                        child,
                        [x for x in leaves if child.highest_product(x) >= threshold],
                    )
                )

    def _worst_kth_score(self, query_node: Node) -> float:
        min_score = self._scores[query_node.rows, -1].min()
        return -np.inf if min_score == _NO_SCORE else float(min_score)

    def _score(self, query_rows: slice, data_rows: np.ndarray) -> None:
        """Score all pairs of the given query and data rows, and update each query's top k."""
        scores = self._products(self._queries[query_rows], self._data[data_rows])
        ids = self._data_ids[data_rows]
        self.pairs_scored += scores.size
        if self._skip_own_id:
            scores[self._query_ids[query_rows, None] == ids] = _NO_SCORE
        best_scores = self._scores[query_rows]
        best_ids = self._ids[query_rows]
        kth_score = best_scores[:, -1:]
        kth_id = best_ids[:, -1:]
        rows, columns = np.nonzero(
            (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        )
        if not len(rows):
            return
        scores = np.append(best_scores, scores[rows, columns])
        ids = np.append(best_ids, ids[columns])
        rows = np.append(np.repeat(np.arange(len(best_ids)), self._k), rows)
        order = np.lexsort((ids, ~scores, rows))
        starts, _ = find_runs(rows[order])
        top_k = order[ragged_range(starts, np.full(len(starts), self._k))].reshape(
            -1, self._k
        )
        best_scores[:], best_ids[:] = scores[top_k], ids[top_k]

    def _products(self, queries: np.ndarray, data: np.ndarray) -> np.ndarray:
        if self._exact_in_doubles:
            return (queries.astype(np.float64) @ data.astype(np.float64).T).astype(
                np.int64
            )
        exact_products = queries.astype(object) @ data.astype(object).T
        return np.clip(exact_products, -_HIGHEST_SCORE, _HIGHEST_SCORE).astype(np.int64)


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))

"""K2-treap for a single search index shard (Brisaboa, de Bernardo, Konow and Navarro, 2014).

A square grid of weighted points is recursively split into quadrants. Each non-empty cell is a node that stores
its maximum-weight point and passes the rest to its children. A node's weight is therefore an upper bound for its
subtree, and traversing the tree along a row bounds that row over progressively narrower column ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

LEVELS_TYPE = "array<struct<occupied: binary, places: binary, drops: binary>>"
EMPTY_RESULTS = np.empty((0, 3), np.int64)

# Expand every range whose bound is at least this fraction of the query's best, so NumPy works on large arrays.
_NEAR_BEST_RATIO = 0.5

# Masks that spread 32 bits over the even positions of a 64-bit integer, using shifts of 16, 8, 4, 2 and 1.
_MORTON_MASKS = (
    0xFFFFFFFF,
    0xFFFF0000FFFF,
    0xFF00FF00FF00FF,
    0xF0F0F0F0F0F0F0F,
    0x3333333333333333,
    0x5555555555555555,
)


def build_levels(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> list[dict[str, bytes]]:
    """Build the compressed tree in level order. Requires at least one point and unique coordinates.

    ``occupied`` has four bits per node of the parent level, one per quadrant. Each node stores its point's offset
    within its cell and its weight as a delta from its parent's, both packed to the level's minimum byte width.
    """
    height = int(max(rows.max(), columns.max())).bit_length()
    morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(morton_codes)
    morton_codes = morton_codes[order]
    weights = weights[order].astype(np.int64)
    levels = []
    parent_cells = np.zeros(1, np.int64)
    parent_weights = None
    for side_bits in range(height, -1, -1):
        cells = morton_codes >> 2 * side_bits
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        max_indices = (
            np.maximum.reduceat(weights << 32 | np.arange(len(morton_codes)), starts)
            & 0xFFFFFFFF
        )
        cells = cells[starts]
        max_weights = weights[max_indices]
        parents = np.searchsorted(parent_cells, cells >> 2)
        occupied = np.zeros(4 * len(parent_cells), bool)
        occupied[4 * parents + (cells & 3)] = True
        levels.append(
            {
                "occupied": np.packbits(occupied).tobytes(),
                "places": _pack(morton_codes[max_indices] - (cells << 2 * side_bits)),
                "drops": _pack(
                    parent_weights[parents] - max_weights if levels else max_weights
                ),
            }
        )
        morton_codes = np.delete(morton_codes, max_indices)
        weights = np.delete(weights, max_indices)
        parent_cells, parent_weights = cells, max_weights
    return levels


class K2Treap:
    """A decoded, searchable tree. ``rows``, ``columns`` and ``weights`` have one entry per node, root first.

    ``n_opened`` counts the column ranges expanded across all searches.
    """

    def __init__(self, levels: Sequence[dict[str, bytes]]):
        self.height, self.n_opened = len(levels) - 1, 0
        bits = []
        morton_codes = []
        weights = []
        cells = np.zeros(1, np.int64)
        for side_bits, level in zip(range(self.height, -1, -1), levels):
            bits.append(
                np.unpackbits(
                    np.frombuffer(level["occupied"], np.uint8), count=4 * len(cells)
                )
            )
            quadrants = np.flatnonzero(bits[-1])
            cells = cells[quadrants >> 2] << 2 | quadrants & 3
            deltas = _unpack(level["drops"], len(cells))
            weights.append(weights[-1][quadrants >> 2] - deltas if weights else deltas)
            morton_codes.append(
                cells << 2 * side_bits | _unpack(level["places"], len(cells))
            )
        morton_codes = np.concatenate(morton_codes)
        bits = np.concatenate(bits)
        self.rows = _compact_bits(morton_codes >> 1)
        self.columns = _compact_bits(morton_codes)
        self.weights = np.concatenate(weights)
        # Nodes are numbered in level order, so a child's index is the rank of its bit. 0 means no child.
        self._children = np.cumsum(bits[4:], dtype=np.int32) * bits[4:]

    def top_k(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        query_weights: np.ndarray,
        k: int,
        floors: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Return each query's top ``k`` columns as (query, column, score), breaking ties by lowest column.

        ``query_ids`` (0-based), ``rows`` and ``query_weights`` are parallel arrays, and ``floors`` is each query's
        minimum score. A column's score is the sum of query weight times point weight over the query's rows. Those
        rows are traversed together, highest upper bound first, until no remaining range can reach the k-th score.
        """
        n_queries = int(query_ids.max()) + 1
        # A range belongs to one query and spans 2 ** side_bits columns. A path tracks one row within one range. It
        # refers either to a node's cell or, if the node's own point is on that row, to the point (is_point).
        range_query = np.arange(n_queries)
        side_bits = np.full(n_queries, self.height, np.int32)
        path_range = query_ids.astype(np.intp)
        term = np.arange(len(rows), dtype=np.int32)
        node = np.zeros(len(rows), np.int32)
        is_point = np.zeros(len(rows), bool)
        first_column = np.zeros(n_queries, np.int64)
        results = EMPTY_RESULTS
        thresholds = np.full(n_queries, floors, np.int64)
        while len(path_range):
            upper_bound = np.zeros(len(range_query), np.int64)
            np.add.at(upper_bound, path_range, query_weights[term] * self.weights[node])
            is_candidate = (side_bits == 0) & (upper_bound >= thresholds[range_query])
            if is_candidate.any():
                candidates = np.column_stack(
                    [
                        range_query[is_candidate],
                        first_column[is_candidate],
                        upper_bound[is_candidate],
                    ]
                )
                results, ranks = select_top_k_results(
                    np.concatenate([results, candidates]), k
                )
                thresholds[results[ranks == k - 1, 0]] = results[ranks == k - 1, 2]

            is_active = (side_bits > 0) & (upper_bound >= thresholds[range_query])
            max_bound = np.zeros(n_queries, np.int64)
            np.maximum.at(max_bound, range_query[is_active], upper_bound[is_active])
            should_expand = is_active & (
                upper_bound >= _NEAR_BEST_RATIO * max_bound[range_query]
            )
            should_defer = is_active & ~should_expand
            self.n_opened += int(should_expand.sum())

            expanded = np.flatnonzero(should_expand[path_range])
            deferred = np.flatnonzero(should_defer[path_range])
            parent_path, half, child_node, child_is_point = self._descend(
                node[expanded],
                is_point[expanded],
                rows[term[expanded]],
                side_bits[path_range[expanded]] - 1,
            )
            parent_path = expanded[parent_path]
            new_range_ids = np.where(
                should_defer,
                np.cumsum(should_defer) - 1,
                should_defer.sum() + 2 * (np.cumsum(should_expand) - 1),
            )
            path_range = np.concatenate(
                [
                    new_range_ids[path_range[deferred]],
                    new_range_ids[path_range[parent_path]] + half,
                ]
            )
            term = np.concatenate([term[deferred], term[parent_path]])
            node = np.concatenate([node[deferred], child_node])
            is_point = np.concatenate([is_point[deferred], child_is_point])
            child_starts = first_column[should_expand, None] + (
                np.arange(2) << side_bits[should_expand, None] - 1
            )
            first_column = np.concatenate(
                [first_column[should_defer], child_starts.ravel()]
            )
            range_query = np.concatenate(
                [range_query[should_defer], range_query[should_expand].repeat(2)]
            )
            side_bits = np.concatenate(
                [side_bits[should_defer], side_bits[should_expand].repeat(2) - 1]
            )
        return results

    def _descend(
        self, node: np.ndarray, is_point: np.ndarray, row: np.ndarray, bit: np.ndarray
    ) -> tuple:
        """Advance paths one level, returning each new path's parent index, range half, node and point flag."""
        point_paths = np.flatnonzero(self.rows[node] == row)
        cell_paths = np.flatnonzero(~is_point)
        children = (
            self._children.reshape(-1, 2)
            .take((2 * node + (row >> bit & 1))[cell_paths], axis=0)
            .ravel()
        )
        occupied = np.flatnonzero(children)
        return (
            np.concatenate([cell_paths[occupied >> 1], point_paths]),
            np.concatenate(
                [occupied & 1, self.columns[node[point_paths]] >> bit[point_paths] & 1]
            ),
            np.concatenate([children[occupied], node[point_paths]]),
            np.arange(len(occupied) + len(point_paths)) >= len(occupied),
        )


def select_top_k_results(answers: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` results per query and their 0-based ranks."""
    answers = answers[np.lexsort((answers[:, 1], -answers[:, 2], answers[:, 0]))]
    ranks = np.arange(len(answers)) - np.searchsorted(answers[:, 0], answers[:, 0])
    return answers[ranks < k], ranks[ranks < k]


def _spread_bits(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.int64)
    for shift, mask in zip((16, 8, 4, 2, 1), _MORTON_MASKS[1:]):
        values = (values | values << shift) & mask
    return values


def _compact_bits(morton_codes: np.ndarray) -> np.ndarray:
    for shift, mask in zip((0, 1, 2, 4, 8, 16), reversed(_MORTON_MASKS)):
        morton_codes = (morton_codes | morton_codes >> shift) & mask
    return morton_codes.astype(np.int32)


def _pack(values: np.ndarray) -> bytes:
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: bytes, count: int) -> np.ndarray:
    width = len(packed) // max(count, 1)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(packed, np.uint8).reshape(count, width)
    return values.view("<i8").ravel()

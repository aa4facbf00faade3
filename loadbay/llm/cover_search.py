"""Exact top-k inner-product search using dual-tree traversal of cover trees (Curtin and Ram, 2014).

The centres and covering radii of a query node and a candidate node give an upper bound on the score of any vector
pair under them. A node pair is pruned once that bound is below the lowest k-th score among the node's queries.

The top level of the tree is broadcast to all tasks. It partitions the candidates into cells, and each query is
routed only to the cells that its bound cannot prune. Within a cell, both sides are split into blocks of bounded
size. Each block pair (a tile) gets its own cover trees and is searched by one task. The per-tile top-k results
are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    exists,
    explode,
    format_string,
    get,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.documents import column, limit_arrow_batch_size
from loadbay.operators.ordering import top_n_per_group
from loadbay.operators.snapshots import materialize
from loadbay.runtime import broadcast_with_code, register_module_by_value

register_module_by_value(__name__)

# The covering distance shrinks by this factor at each level. Halving it would make every point of a
# high-dimensional dataset a child of the root.
_BASE = 1.3
_LEAF_SIZE = 32
_CANDIDATES_PER_STEP = 2048
_ROWS_PER_STEP = 256
_SAMPLED_PER_CELL = 16
_NO_SCORE = np.iinfo(np.int64).min
# Scores are clamped to this magnitude. A clamped score raises an error only if it is in the final results.
_OVERFLOW = np.iinfo(np.int64).max


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 8192,
    max_cells: int = 512,
) -> DataFrame:
    """Return up to ``k`` highest inner products for each query, breaking ties by the smaller id.

    Vectors are integer arrays, so scores are exact. The output columns are ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. ``skip_own_id`` excludes candidates with the same id as the query.
    The top level is fitted on a sample of 16 rows per cell, for at most ``max_cells`` cells. The sample affects
    pruning efficiency but never the results. Each task holds about ``block_rows`` vectors from each side.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated, and queries with the same id share one ranking. If either input is empty, so is
    the result. Other columns are ignored. A result whose score overflows a long raises an error.
    """
    if min(k, block_rows, max_cells) < 1:
        raise ValueError("k, the block size and the number of cells must be positive")
    query_df, candidate_df = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    query_df, candidate_df = plan_tiles(
        query_df, candidate_df, k + skip_own_id, block_rows, max_cells
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k, skip_own_id)

    tiles = query_df.groupBy("tile").cogroup(candidate_df.groupBy("tile"))
    matches_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k_df = top_n_per_group(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    overflow_error = raise_error(
        format_string("the score of %d for %d overflows", "vec_id", "query_id")
    )
    score = when(F.abs("score") < _OVERFLOW, col("score")).otherwise(overflow_error)
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def plan_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    n_best: int,
    block_rows: int,
    max_cells: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate each side's ``id`` and ``vector`` to every ``tile`` that could contain a top ``n_best`` match."""
    limit_arrow_batch_size(candidates.sparkSession)
    n_cells = min(candidates.count() // block_rows + 1, max_cells)
    sample = (
        candidates.orderBy(xxhash64("id", "vector"))
        .limit(n_cells * _SAMPLED_PER_CELL)
        .toArrow()
    )
    index = CellIndex.fit(sample, n_cells)

    assigned_df = materialize(
        _map_batches(candidates, index, CellIndex.assign, "cell int, distance double")
    )
    n_candidates, radii = _collect_cell_stats(
        assigned_df, n_cells, count("*"), F.max("distance")
    )
    routed_df = _map_batches(
        queries,
        replace(index, radii=radii, n_best=n_best),
        CellIndex.route,
        "cells array<int>",
    )
    routed_df = materialize(routed_df).select(
        "id", "vector", explode("cells").alias("cell")
    )
    (n_queries,) = _collect_cell_stats(routed_df, n_cells, count("*"))

    def count_blocks(row_counts: np.ndarray) -> Column:
        return get(lit(np.ceil(row_counts / block_rows).astype(np.int32)), "cell")

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        n_blocks: Column,
        other_column: str,
        n_other: Column,
    ) -> DataFrame:
        bucketed_df = df.where(n_other > 0).withColumn(
            block_column, pmod(F.hash("id", "vector"), n_blocks)
        )
        replicated_df = bucketed_df.withColumn(
            other_column, explode(sequence(lit(0), n_other - 1))
        )
        return replicated_df.select(
            "id",
            "vector",
            struct("cell", "query_block", "candidate_block").alias("tile"),
        )

    sides = ("query_block", count_blocks(n_queries)), (
        "candidate_block",
        count_blocks(n_candidates),
    )
    return assign_tiles(routed_df, *sides[0], *sides[1]), assign_tiles(
        assigned_df, *sides[1], *sides[0]
    )


@dataclass(frozen=True)
class CellIndex:
    """Top-level index of cell ``centres`` and the ``radii`` covering the candidates nearest to each.

    ``witnesses`` holds sampled candidates with distinct ids. A query's ``n_best``-th score against them is a lower
    bound on the scores of its results.
    """

    centres: np.ndarray
    witnesses: np.ndarray
    radii: np.ndarray | None = None
    n_best: int = 1

    @classmethod
    def fit(cls, sample: pa.Table, n_cells: int) -> CellIndex:
        """Select cell centres from the sample by farthest-first traversal."""
        points = (
            _to_padded_matrix(sample["vector"]).astype(np.float64)
            if len(sample)
            else np.zeros((1, 0))
        )
        centre_indices = [0]
        min_distances = np.linalg.norm(points - points[0], axis=1)
        while len(centre_indices) < n_cells and min_distances.any():
            centre_indices.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances,
                np.linalg.norm(points - points[centre_indices[-1]], axis=1),
            )
        return cls(
            points[centre_indices],
            points[np.unique(sample["id"].to_numpy(), return_index=True)[1]],
        )

    def assign(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's nearest ``cell`` and its ``distance`` from that cell's centre."""
        centres = _pad_to_width(self.centres, vectors.shape[1])
        # Unlike matmul, einsum rounds a row identically in every batch, so duplicates get the same cell.
        nearest = (
            (centres**2).sum(axis=1) - 2 * np.einsum("id,cd->ic", vectors, centres)
        ).argmin(axis=1)
        return {
            "cell": nearest.astype(np.int32),
            "distance": np.linalg.norm(vectors - centres[nearest], axis=1),
        }

    def route(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Return the ``cells`` that may contain a result for each query, allowing for rounding error."""
        centres, witnesses = (
            _pad_to_width(points, vectors.shape[1])
            for points in (self.centres, self.witnesses)
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        lower_bounds = -np.inf
        if len(witnesses) >= self.n_best:
            scores = vectors @ witnesses.T - 1e-9 * norms * np.linalg.norm(
                witnesses, axis=1
            )
            lower_bounds = np.partition(scores, -self.n_best, axis=1)[
                :, -self.n_best, None
            ]
        padded_radii = self.radii + 1e-9 * (
            self.radii + np.linalg.norm(centres, axis=1)
        )
        should_search = vectors @ centres.T + norms * padded_radii >= lower_bounds
        offsets = np.append(0, np.cumsum(should_search.sum(axis=1))).astype(np.int32)
        return {
            "cells": pa.ListArray.from_arrays(
                offsets, np.nonzero(should_search)[1].astype(np.int32)
            )
        }


class CoverTree:
    """Cover tree stored in flat arrays. Node 0 is the root, and each node's points and children are contiguous.

    A node's children form an epsilon-net of its points: their centres are more than the level's covering distance
    apart, and every point is within that distance of one of them. The first child shares its parent's centre.
    ``order`` is the permutation that sorts the points into tree order.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        points = points.astype(np.float64)
        self.order = np.arange(len(points))
        ranges = [(0, len(points))]
        radii = []
        children = []
        while len(radii) < len(ranges):
            start, end = ranges[len(radii)]
            members = self.order[start:end]
            offsets = points[members] - points[members[0]]
            radii.append(math.sqrt(np.einsum("ij,ij->i", offsets, offsets).max()))
            first_child = len(ranges)
            if end - start > leaf_size and radii[-1] > 0:
                labels = _assign_greedy_centres(
                    offsets, _BASE ** (math.ceil(math.log(radii[-1], _BASE) - 1e-9) - 1)
                )
                is_centre = labels == np.arange(len(members))
                self.order[start:end] = members[np.lexsort((~is_centre, labels))]
                boundaries = start + np.cumsum(
                    [0, *np.bincount(labels, minlength=len(members))[is_centre]]
                )
                ranges += zip(boundaries[:-1].tolist(), boundaries[1:].tolist())
            children.append((first_child, len(ranges)))
        self.starts, self.ends = np.array(ranges).T
        self.first_children, self.last_children = np.array(children).T
        self.is_leaf = self.first_children == self.last_children
        self.radii = np.array(radii)
        self.centres = points[self.order[self.starts]]
        self.norms = np.linalg.norm(self.centres, axis=1)


class DualTreeSearch:
    """Dual-tree search that stores each query's top ``k`` ``scores`` and ``ids`` in descending score order.

    ``n_scored`` counts the vector pairs evaluated.
    """

    def __init__(
        self,
        query_ids,
        queries,
        candidate_ids,
        candidates,
        k: int,
        skip_own_id: bool = True,
    ):
        self._asking = CoverTree(queries)
        self._offered = CoverTree(candidates)
        self.query_ids, self._candidate_ids = (
            query_ids[self._asking.order],
            candidate_ids[self._offered.order],
        )
        # Float multiplication is much faster, and is exact while the products stay below 2 ** 53.
        score_bound = math.prod(
            np.linalg.norm(vectors, axis=1).max() for vectors in (queries, candidates)
        )
        exact_dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        self._queries = queries[self._asking.order].astype(exact_dtype)
        self._candidates = candidates[self._offered.order].astype(exact_dtype)
        self._k, self._skip_own_id = k, skip_own_id
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0
        self._visit(0, np.zeros(1, np.intp))

    def _visit(self, node: int, ref_nodes: np.ndarray) -> None:
        """Search reference (candidate) nodes for a query node, always expanding the side with the larger radius."""
        query_tree, ref_tree = self._asking, self._offered
        is_base_case = (
            query_tree.is_leaf[node]
            or query_tree.ends[node] - query_tree.starts[node] <= _LEAF_SIZE
        )
        while True:
            ref_nodes = ref_nodes[self._bounds(node, ref_nodes) >= self._worst(node)]
            expand = ~ref_tree.is_leaf[ref_nodes] & (
                is_base_case | (ref_tree.radii[ref_nodes] > query_tree.radii[node])
            )
            if not expand.any():
                break
            children = _concat_ranges(
                ref_tree.first_children[ref_nodes[expand]],
                ref_tree.last_children[ref_nodes[expand]],
            )
            ref_nodes = np.concatenate([ref_nodes[~expand], children])
        if not is_base_case:
            for query_child in range(
                query_tree.first_children[node], query_tree.last_children[node]
            ):
                self._visit(query_child, ref_nodes)
            return

        # Score the leaves with the highest upper bounds first, so their scores can prune the rest.
        bounds = self._bounds(node, ref_nodes)
        bound_order = np.argsort(-bounds)
        leaves = ref_nodes[bound_order]
        points = _concat_ranges(ref_tree.starts[leaves], ref_tree.ends[leaves])
        bounds = np.repeat(
            bounds[bound_order], (ref_tree.ends - ref_tree.starts)[leaves]
        )
        offset, step = 0, _LEAF_SIZE * 4
        while offset < len(points) and bounds[offset] >= self._worst(node):
            for row in range(
                query_tree.starts[node], query_tree.ends[node], _LEAF_SIZE
            ):
                self._score(
                    slice(row, min(row + _LEAF_SIZE, query_tree.ends[node])),
                    points[offset : offset + step],
                )
            offset = offset + step
            step = min(step * 4, _CANDIDATES_PER_STEP)

    def _bounds(self, node: int, ref_nodes: np.ndarray) -> np.ndarray:
        """Return the score upper bound for a query node against each reference node, allowing for rounding error."""
        query_tree, ref_tree = self._asking, self._offered
        radius = query_tree.radii[node]
        norm = query_tree.norms[node]
        radii = ref_tree.radii[ref_nodes]
        norms = ref_tree.norms[ref_nodes]
        slack = radius * norms + radii * norm + radius * radii
        bounds = (
            ref_tree.centres[ref_nodes] @ query_tree.centres[node]
            + slack
            + 1e-9 * (slack + norm * norms)
        )
        return np.maximum(bounds, _NO_SCORE)

    def _worst(self, node: int) -> int:
        return self.scores[
            self._asking.starts[node] : self._asking.ends[node], -1
        ].min()

    def _score(self, rows: slice, points: np.ndarray) -> None:
        scores = self._queries[rows] @ self._candidates[points].T
        scores = (
            scores.clip(-_OVERFLOW, _OVERFLOW) if scores.dtype == object else scores
        ).astype(np.int64)
        ids = self._candidate_ids[points]
        self.n_scored += scores.size
        if self._skip_own_id:
            scores[self.query_ids[rows, None] == ids] = _NO_SCORE
        row_idx, col_idx = np.nonzero(scores >= self.scores[rows, -1:])
        if not len(row_idx):
            return
        query_idx = np.concatenate(
            [np.repeat(np.arange(len(scores)), self._k), row_idx]
        )
        all_scores = np.concatenate(
            [self.scores[rows].ravel(), scores[row_idx, col_idx]]
        )
        all_ids = np.concatenate([self.ids[rows].ravel(), ids[col_idx]])
        order = np.lexsort((all_ids, ~all_scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], np.arange(len(scores)))[:, None]
            + np.arange(self._k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k_idx], all_ids[top_k_idx]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    columns = {
        "id": column(id_column).cast("long"),
        "vector": column(vector_column).cast("array<long>"),
    }
    # The generator blocks predicate pushdown, which would evaluate the vector expression again in the filter.
    projected_df = df.select(
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
    )
    return projected_df.where(
        col("id").isNotNull() & ~exists("vector", lambda x: x.isNull())
    )


def _map_batches(
    df: DataFrame,
    index: CellIndex,
    func: Callable[[CellIndex, np.ndarray], dict],
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of vectors and append the columns it returns."""
    broadcast_index = broadcast_with_code(df.sparkSession, index)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_STEP):
                chunk = batch.slice(offset, _ROWS_PER_STEP)
                vectors = _pad_to_width(
                    _to_padded_matrix(chunk["vector"]),
                    broadcast_index.value.centres.shape[1],
                ).astype(np.float64)
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "vector": chunk["vector"],
                        **func(broadcast_index.value, vectors),
                    }
                )

    return df.mapInArrow(append_columns, f"id long, vector array<long>, {added_schema}")


def _collect_cell_stats(
    df: DataFrame, n_cells: int, *aggregations: Column
) -> np.ndarray:
    stats = np.zeros((len(aggregations), n_cells))
    for cell, *values in df.groupBy("cell").agg(*aggregations).collect():
        stats[:, cell] = values
    return stats


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    width = max(
        pc.max(pc.list_value_length(rows["vector"])).as_py()
        for rows in (query_rows, candidate_rows)
    )
    search = DualTreeSearch(
        *_to_ids_and_matrix(query_rows, width),
        *_to_ids_and_matrix(candidate_rows, width),
        k,
        skip_own_id,
    )
    row_idx, col_idx = np.nonzero(search.scores != _NO_SCORE)
    matches = (
        search.query_ids[row_idx],
        search.ids[row_idx, col_idx],
        search.scores[row_idx, col_idx],
    )
    return pa.table(matches, ["query_id", "vec_id", "score"])


def _to_ids_and_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows and return their ids and padded vectors. Duplicates always hash to the same block."""
    unique_rows = np.unique(
        np.column_stack(
            [
                rows["id"].to_numpy(),
                _pad_to_width(_to_padded_matrix(rows["vector"]), width),
            ]
        ),
        axis=0,
    )
    return unique_rows[:, 0], unique_rows[:, 1:]


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return (
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
        if matrix.shape[1] < width
        else matrix
    )


def _assign_greedy_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's nearest centre, choosing centres by farthest-first traversal from point 0."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    min_sq_distances = sq_norms.copy()
    labels = np.zeros(len(points), np.intp)
    while min_sq_distances[centre := min_sq_distances.argmax()] > radius**2:
        sq_distances = sq_norms - 2 * (points @ points[centre]) + sq_norms[centre]
        sq_distances[centre] = 0
        is_closer = (sq_distances < min_sq_distances) & (min_sq_distances > 0)
        min_sq_distances[is_closer], labels[is_closer] = (
            np.maximum(sq_distances[is_closer], 0),
            centre,
        )
    return labels


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )

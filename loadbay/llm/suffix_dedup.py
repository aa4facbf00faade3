"""Deduplicate repeated byte strings with longest-previous-factor (LPF) arrays, keeping the first occurrence.

A suffix's longest match with an earlier suffix is with the nearest suffix on either side in sorted order that
has a smaller position (Crochemore and Ilie, 2008). No global suffix array is built: suffixes that share a
``min_bytes`` prefix have the same anchor, so each task sorts only the suffixes for its anchors, and only to that
depth. A suffix with a unique anchor has no match and is not sorted. See ``passages`` for the data flow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.llm.documents import select_ids_and_bytes
from loadbay.llm.passages import (
    BLOCK_BYTES,
    ANCHOR_SKEW_THRESHOLD,
    BlockLayout,
    DedupStrategy,
    WindowRuns,
    group_windows_by_anchor,
    remove_duplicate_passages,
    extend_rolling_hashes,
)
from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

_SUFFIXES_PER_COMPARISON = 2**13


def remove_later_copies(
    documents: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowded_anchor: int = ANCHOR_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same text, where matches may overlap.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (zero-based UTF-8
    offsets, end exclusive) and ``kept_bytes``, which is binary because a span may split a multibyte character.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Duplicate rows and rows
    that share an id are separate documents ordered by text, so one of them keeps the first occurrence. Null ids
    sort first, in unspecified order. Each text is held in memory by a single task, regardless of length. Empty
    input returns no rows, and other columns are ignored. ``block_bytes`` and ``crowded_anchor`` (the anchor skew
    threshold) control the work per task.
    """
    if min_bytes < 1:
        raise ValueError("a match needs at least one byte")
    texts = select_ids_and_bytes(documents, id_column, text_column)
    return remove_duplicate_passages(
        texts, _SuffixArrayStrategy(min_bytes), block_bytes, crowded_anchor
    ).select(
        "doc_id",
        col("n_units").alias("n_bytes"),
        "n_removed",
        "spans",
        col("kept").alias("kept_bytes"),
    )


def longest_previous_factors(
    data: bytes, starts: np.ndarray, depth: int, at_least: int = 1
) -> np.ndarray:
    """Return the length of the longest match with an earlier start for each of the ascending ``starts``.

    Matches are capped at ``depth`` bytes, and every start must have that many bytes remaining. Matches shorter
    than ``at_least`` are reported as 0.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), depth
    )[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    lcp = _compute_lcp_array(prefixes, suffix_array)
    lcp[lcp < at_least] = 0
    previous_lcp = _match_with_previous_smaller(suffix_array, np.append(0, lcp))
    next_lcp = _match_with_previous_smaller(
        suffix_array[::-1], np.append(0, lcp[::-1])
    )[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _compute_lcp_array(prefixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the next one in sorted order."""
    lcp = np.empty(len(suffix_array) - 1, np.int64)
    for batch_start in range(0, len(lcp), _SUFFIXES_PER_COMPARISON):
        batch = prefixes[
            suffix_array[batch_start : batch_start + _SUFFIXES_PER_COMPARISON + 1]
        ]
        mismatches = np.ones((len(batch) - 1, batch.shape[1] + 1), bool)
        np.not_equal(batch[:-1], batch[1:], out=mismatches[:, :-1])
        lcp[batch_start : batch_start + len(mismatches)] = mismatches.argmax(axis=1)
    return lcp


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding entry that has a smaller position, by pointer jumping."""
    nearest = np.arange(len(positions)) - 1
    active = np.flatnonzero((lcp > 0) & (positions[nearest] > positions))
    while len(active):
        skipped = nearest[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        nearest[active] = nearest[skipped]
        active = active[
            (lcp[active] > 0) & (positions[nearest[active]] > positions[active])
        ]
    return lcp


class _ByteLayout(BlockLayout):
    separator = b""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self.bounds = np.cumsum([0, *map(len, texts)])

    def hashes(self, start: int, end: int, length: int) -> np.ndarray:
        width = 8 if length >= 8 else 1
        units = np.ndarray(
            end - start - width + 1, f"<u{width}", self.data, start, strides=(1,)
        )
        return extend_rolling_hashes(units.astype(np.uint64), width, length)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


@dataclass(frozen=True)
class _SuffixArrayStrategy(DedupStrategy):
    window: int
    keeps_first = True

    @property
    def bytes_per_key(self) -> float:
        return max(self.window / 4, 1)

    def layout(self, texts: Sequence[bytes]) -> BlockLayout:
        return _ByteLayout(texts)

    def keys(self, layout: BlockLayout) -> np.ndarray:
        return self._runs(layout).anchors

    def suspects(
        self, layout: BlockLayout, estimate_counts
    ) -> tuple[WindowRuns, np.ndarray]:
        runs = self._runs(layout)
        counts = estimate_counts(runs.anchors)
        return runs.where(counts > 1), counts[counts > 1]

    def judge(self, layout: _ByteLayout, starts: np.ndarray) -> np.ndarray:
        return (
            longest_previous_factors(
                layout.data, starts, self.window, at_least=self.window
            )
            > 0
        )

    def _runs(self, layout: BlockLayout) -> WindowRuns:
        return group_windows_by_anchor(
            layout,
            self.window,
            max(self.window // 3, 1),
            layout.window_starts(self.window),
        )

"""Remove every occurrence of a repeated word sequence, using a count-min sketch as a prefilter.

The first pass sketches the windows of each block and merges the sketches. The sketch never underestimates,
so the second pass can safely consider only windows with an estimated count above one. It groups those
candidates by their actual words to eliminate false positives. See ``passages`` for the data flow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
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


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowded_anchor: int = ANCHOR_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word
    offsets, end exclusive) and ``kept_text``, the remaining words joined by single spaces. Other columns are ignored.

    A null or blank text has no words, and a text shorter than a window keeps all its words. Duplicate rows and
    rows that share an id (including null) are separate documents, so repeated text is removed from all of them.
    Each text is held in memory by a single task, regardless of length, and empty input returns no rows.
    ``block_bytes`` and ``crowded_anchor`` (the anchor skew threshold) control the work per task and never
    affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = select_ids_and_bytes(documents, id_column, text_column)
    return remove_duplicate_passages(
        texts, _WordWindowStrategy(window_words), block_bytes, crowded_anchor
    ).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("kept_text"),
    )


class _WordLayout(BlockLayout):
    separator = b" "

    def __init__(self, texts: Sequence[bytes]):
        self._texts = [b" ".join(text.split()) for text in texts]
        self._data = b"".join(text + b" " for text in self._texts if text)
        self._offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord(" ")) + 1
        )
        self._word_hashes = None
        self.bounds = np.cumsum(
            [0, *(text.count(b" ") + 1 if text else 0 for text in self._texts)]
        )

    def hashes(self, start: int, end: int, length: int) -> np.ndarray:
        if self._word_hashes is None:
            digests = (
                b"".join(map(xxhash.xxh3_64_digest, text.split()))
                for text in self._texts
            )
            self._word_hashes = np.frombuffer(b"".join(digests), "<u8")
        return extend_rolling_hashes(self._word_hashes[start:end], 1, length)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self._data
        return [
            data[a:b]
            for a, b in zip(
                self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist()
            )
        ]


@dataclass(frozen=True)
class _WordWindowStrategy(DedupStrategy):
    window: int
    keeps_first = False
    bytes_per_key = 5

    def layout(self, texts: Sequence[bytes]) -> BlockLayout:
        return _WordLayout(texts)

    def keys(self, layout: BlockLayout) -> np.ndarray:
        """Return the window hashes followed by their anchors, whose counts are used to detect skew."""
        is_window_start = layout.window_starts(self.window)
        window_hashes = layout.hashes(0, len(is_window_start), self.window)[
            np.flatnonzero(is_window_start)
        ]
        return np.concatenate(
            [window_hashes, self._runs(layout, is_window_start).anchors]
        )

    def suspects(
        self, layout: BlockLayout, estimate_counts
    ) -> tuple[WindowRuns, np.ndarray]:
        keys = self.keys(layout)
        counts = estimate_counts(keys)
        is_candidate = layout.window_starts(self.window)
        n_windows = np.count_nonzero(is_candidate)
        is_candidate[np.flatnonzero(is_candidate)] = counts[:n_windows] > 1
        runs = self._runs(layout, is_candidate)
        anchors, first_indices = np.unique(keys[n_windows:], return_index=True)
        return (
            runs,
            counts[n_windows + first_indices[np.searchsorted(anchors, runs.anchors)]],
        )

    def judge(self, layout: BlockLayout, starts: np.ndarray) -> np.ndarray:
        windows = pa.array(layout.cut(starts, starts + self.window), pa.large_binary())
        group_ids = windows.dictionary_encode().indices.to_numpy()
        return np.bincount(group_ids)[group_ids] > 1

    def _runs(self, layout: BlockLayout, window_mask: np.ndarray) -> WindowRuns:
        return group_windows_by_anchor(
            layout, self.window, max(self.window // 5, 1), window_mask
        )

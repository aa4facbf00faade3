"""Passage deduplication pipeline shared by the word-level and byte-level strategies.

1. Documents are hash-partitioned into blocks of a few megabytes. Each block builds a count-min sketch of its
   keys, and the merged sketch identifies its candidate duplicate windows.
2. The candidates' text is shuffled by anchor (minimizer): the smallest hash inside the window. Identical
   windows share an anchor, as do most adjacent ones, so a run of windows is shuffled as a single piece.
3. The strategy detects duplicates by comparing the window text. Hashes are only used for partitioning.
4. The duplicate spans are shuffled back to their blocks and removed from the text.

Identical pieces are deduplicated before and after each shuffle, so a very frequent passage costs one piece per
block. Pieces with a skewed anchor are partitioned first by their full text, and then by individual window.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, pmod, when, xxhash64

from loadbay.llm.count_min import (
    KEYS_PER_SHARD,
    SKETCH_SCHEMA,
    look_up,
    merge_sketches,
    build_partition_sketch,
)
from loadbay.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

BLOCK_BYTES = 4 * 1024 * 1024
ANCHOR_SKEW_THRESHOLD = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_SLICE = 2**15
_PIECES_PER_BATCH = 4096

# A piece is a run of ``n_windows`` windows beginning at ``start``. A null text marks it for removal.
_PIECE_SCHEMA = "route long, doc_id long, block int, start long, n_windows long, crowded boolean, text binary"
_PIECE_ARROW_SCHEMA = pa.schema(
    [
        ("route", pa.int64()),
        ("doc_id", pa.int64()),
        ("block", pa.int32()),
        ("start", pa.int64()),
        ("n_windows", pa.int64()),
        ("crowded", pa.bool_()),
        ("text", pa.binary()),
    ]
)
_RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class BlockLayout(ABC):
    """A block's texts concatenated into one sequence of units. Text ``i`` starts at unit ``bounds[i]``."""

    separator: bytes
    bounds: np.ndarray

    @abstractmethod
    def hashes(self, start: int, end: int, length: int) -> np.ndarray:
        """Return a hash of every ``length`` consecutive units between ``start`` and ``end``."""

    @abstractmethod
    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Extract the text of each range of units."""

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return a mask of the units where a full window can start without crossing a text boundary."""
        sizes = np.diff(self.bounds)
        n_windows = np.maximum(sizes - window_size + 1, 0)
        run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive window starts, each with the hash of the anchor that its windows share."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> WindowRuns:
        return WindowRuns(self.starts[mask], self.ends[mask], self.anchors[mask])


class DedupStrategy(ABC):
    """Interface defining the text units, sketch keys and window comparison used for deduplication."""

    window: int
    keeps_first: bool
    bytes_per_key: float

    @abstractmethod
    def layout(self, texts: Sequence[bytes]) -> BlockLayout:
        """Build a layout of the texts in this strategy's units."""

    @abstractmethod
    def keys(self, layout: BlockLayout) -> np.ndarray:
        """Return the hashes that a block adds to the sketch."""

    @abstractmethod
    def suspects(
        self, layout: BlockLayout, estimate_counts
    ) -> tuple[WindowRuns, np.ndarray]:
        """Return candidate duplicate runs and their anchor counts. ``estimate_counts`` gives counts for ``keys``."""

    @abstractmethod
    def judge(self, pieces: BlockLayout, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the windows at ``starts`` to remove. Identical windows arrive in corpus order."""


def remove_duplicate_passages(
    texts_df: DataFrame, strategy: DedupStrategy, block_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return the size, removed ``spans`` and ``kept`` bytes for each row of ``doc_id`` and ``text``.

    The three passes over the blocks share one query plan, so the texts are shuffled only once.
    """
    n_bytes = texts_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), get_shuffle_partitions(texts_df.sparkSession)
    )
    n_shards = math.ceil(n_bytes / strategy.bytes_per_key / KEYS_PER_SHARD)
    n_shards = max(n_shards, get_shuffle_partitions(texts_df.sparkSession))
    # Rows that share an id go to the same block, where they are sorted by text. Null ids are distributed by text hash.
    block_id = pmod(
        xxhash64("doc_id", when(isnull("doc_id"), col("text"))), lit(n_blocks)
    ).cast("int")

    def group_by_block():
        return texts_df.select(block_id.alias("block"), "doc_id", "text").groupBy(
            "block"
        )

    def build_block_sketch(documents: pa.Table) -> pa.Table:
        _, layout = _build_block_layout(strategy, documents)
        return build_partition_sketch(
            documents["block"][0].as_py(), strategy.keys(layout), n_shards
        )

    def extract_candidates(documents: pa.Table, estimates: pa.Table) -> pa.Table:
        estimate_counts = partial(look_up, n_shards=n_shards, answers=estimates)
        return _split_into_pieces(strategy, documents, estimate_counts, skew_threshold)

    def deduplicate_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _deduplicate_partition(strategy, batches)

    def remove_block_spans(documents: pa.Table, spans: pa.Table) -> pa.Table:
        return _remove_spans(strategy, documents, spans)

    estimates_df = merge_sketches(
        group_by_block().applyInArrow(build_block_sketch, SKETCH_SCHEMA)
    )
    pieces_df = (
        group_by_block()
        .cogroup(estimates_df.groupBy("block"))
        .applyInArrow(extract_candidates, _PIECE_SCHEMA)
    )
    # The first pass splits skewed pieces into single windows, and the second shuffle co-locates matching ones.
    for _ in range(2):
        sorted_df = pieces_df.repartition("route").sortWithinPartitions(
            "route", "doc_id", "block", "start"
        )
        pieces_df = sorted_df.mapInArrow(deduplicate_pieces, _PIECE_SCHEMA)
    spans_df = pieces_df.select("block", "start", "n_windows")
    return (
        group_by_block()
        .cogroup(spans_df.groupBy("block"))
        .applyInArrow(remove_block_spans, _RESULT_SCHEMA)
    )


def extend_rolling_hashes(
    hashes: np.ndarray, current_length: int, target_length: int
) -> np.ndarray:
    """Combine rolling hashes of ``current_length`` units into rolling hashes of ``target_length`` units."""
    while current_length < target_length:
        step = min(current_length, target_length - current_length)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint64(29))) + hashes[step:]
        current_length += step
    return hashes * _HASH_MULTIPLIER


def group_windows_by_anchor(
    layout: BlockLayout, window_size: int, ngram_size: int, start_mask: np.ndarray
) -> WindowRuns:
    """Group the window starts in ``start_mask`` by anchor, the leftmost minimum hash of ``ngram_size`` units.

    Identical windows have their anchors at the same offset, so they never share a run.
    """
    n_starts = max(len(start_mask) - window_size + 1, 0)
    position_mask = np.uint64(2 ** (_WINDOWS_PER_SLICE + window_size).bit_length() - 1)
    change_points = [np.empty(0, np.intp)]
    anchors = [np.empty(0, np.uint64)]
    previous_position = -1
    for offset in range(0, n_starts, _WINDOWS_PER_SLICE):
        ngram_hashes = layout.hashes(
            offset,
            min(offset + _WINDOWS_PER_SLICE, n_starts) + window_size - 1,
            ngram_size,
        )
        min_hashes = (ngram_hashes & ~position_mask) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width < window_size - ngram_size + 1:
            step = min(width, window_size - ngram_size + 1 - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        positions = (min_hashes & position_mask).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(positions, prepend=previous_position - offset)
        )
        change_points.append(change_indices + offset)
        anchors.append(ngram_hashes[positions[change_indices]])
        previous_position = positions[-1] + offset
    breaks = np.concatenate(change_points)
    starts, ends = find_mask_runs(start_mask, breaks)
    return WindowRuns(
        starts,
        ends,
        np.concatenate(anchors)[np.searchsorted(breaks, starts, "right") - 1],
    )


def find_mask_runs(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the True runs in ``mask``, splitting before each index in ``breaks``."""
    padded = np.concatenate([[False], mask, [False]])
    continues_run = padded[:-1] & padded[1:]
    continues_run[breaks] = False
    return np.flatnonzero(padded[1:] & ~continues_run), np.flatnonzero(
        padded[:-1] & ~continues_run
    )


def _build_block_layout(
    strategy: DedupStrategy, documents: pa.Table
) -> tuple[pa.Array, BlockLayout]:
    """Return a block's ids and text layout, in an order that is deterministic across passes and retries."""
    sorted_documents = documents.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"
    )
    return sorted_documents["doc_id"].combine_chunks(), strategy.layout(
        sorted_documents["text"].to_pylist()
    )


def _split_into_pieces(
    strategy: DedupStrategy, documents: pa.Table, estimate_counts, skew_threshold: int
) -> pa.Table:
    ids, layout = _build_block_layout(strategy, documents)
    runs, anchor_counts = strategy.suspects(layout, estimate_counts)
    texts = layout.cut(runs.starts, runs.ends + strategy.window - 1)
    is_skewed = anchor_counts >= skew_threshold
    partition_keys = runs.anchors.copy()
    partition_keys[is_skewed] = _hash_texts(
        [texts[i] for i in np.flatnonzero(is_skewed)]
    )
    columns = [
        partition_keys.view(np.int64),
        ids.take(np.searchsorted(layout.bounds, runs.starts, "right") - 1),
        np.full(len(texts), documents["block"][0].as_py(), np.int32),
        runs.starts,
        runs.ends - runs.starts,
        is_skewed,
        texts,
    ]
    return pa.concat_tables(
        _deduplicate_exact_pieces(
            strategy, pa.table(columns, schema=_PIECE_ARROW_SCHEMA)
        )
    )


def _deduplicate_partition(
    strategy: DedupStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the pieces of a partition sorted by ``route``, in batches of bounded size."""
    carryover = _PIECE_ARROW_SCHEMA.empty_table()
    for batch in batches:
        batch_table = pa.table(batch.columns, schema=_PIECE_ARROW_SCHEMA)
        yield from batch_table.filter(batch_table["text"].is_null()).to_batches()
        pending = batch_table.filter(batch_table["text"].is_valid())
        for offset in range(0, len(pending), _PIECES_PER_BATCH):
            pieces, exact_duplicates = _deduplicate_exact_pieces(
                strategy,
                pa.concat_tables([carryover, pending.slice(offset, _PIECES_PER_BATCH)]),
            )
            is_skewed = pieces["crowded"].to_numpy()
            # Carried-over pieces are compared again with the rest of their partition key, but split only once.
            needs_split = is_skewed & (np.arange(len(pieces)) >= len(carryover))
            duplicate_runs = _find_duplicate_runs(strategy, pieces.filter(~is_skewed))
            single_windows = _split_into_single_windows(
                strategy, pieces.filter(needs_split)
            )
            yield from pa.concat_tables(
                [exact_duplicates, duplicate_runs, single_windows]
            ).to_batches()
            carryover = pieces.filter(
                pieces["route"].to_numpy() == pieces["route"].to_numpy().max()
            )


def _deduplicate_exact_pieces(
    strategy: DedupStrategy, pieces: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return the first piece for each distinct text, and removal rows for the exact duplicates."""
    text_ids = pieces["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    # A single window from a skewed anchor has a different partition key than the same text elsewhere.
    dedup_keys = text_ids.astype(np.int64) * 2 + pieces["crowded"].to_numpy()
    _, first_indices, group_ids, group_sizes = np.unique(
        dedup_keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_first = np.zeros(len(pieces), bool)
    is_first[first_indices] = True
    duplicates = pieces.filter(
        ~is_first if strategy.keeps_first else group_sizes[group_ids] > 1
    )
    return pieces.filter(is_first), _build_removal_rows(
        duplicates, duplicates["start"].to_numpy(), duplicates["n_windows"]
    )


def _find_duplicate_runs(strategy: DedupStrategy, pieces: pa.Table) -> pa.Table:
    layout = strategy.layout(pieces["text"].to_pylist())
    removal_mask = layout.window_starts(strategy.window)
    starts = np.flatnonzero(removal_mask)
    removal_mask[starts] = strategy.judge(layout, starts) if len(starts) else False
    run_starts, run_ends = find_mask_runs(removal_mask, layout.bounds)
    parent_pieces, starts_in_block = _locate_units(pieces, layout, run_starts)
    return _build_removal_rows(parent_pieces, starts_in_block, run_ends - run_starts)


def _split_into_single_windows(strategy: DedupStrategy, pieces: pa.Table) -> pa.Table:
    layout = strategy.layout(pieces["text"].to_pylist())
    starts = np.flatnonzero(layout.window_starts(strategy.window))
    texts = layout.cut(starts, starts + strategy.window)
    parent_pieces, starts_in_block = _locate_units(pieces, layout, starts)
    n_windows = np.ones(len(starts), np.int64)
    columns = [
        _hash_texts(texts).view(np.int64),
        parent_pieces["doc_id"],
        parent_pieces["block"],
        starts_in_block,
        n_windows,
    ]
    single_windows = pa.table(
        [*columns, np.zeros(len(starts), bool), texts], schema=_PIECE_ARROW_SCHEMA
    )
    # Restore corpus order, which is lost when pieces are partitioned by text hash.
    sort_keys = [(name, "ascending") for name in ("doc_id", "block", "start")]
    return pa.concat_tables(
        _deduplicate_exact_pieces(
            strategy, single_windows.sort_by(sort_keys, null_placement="at_start")
        )
    )


def _locate_units(
    pieces: pa.Table, layout: BlockLayout, unit_offsets: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Map each unit offset in ``layout`` to its parent piece and its offset in the original block."""
    piece_indices = np.searchsorted(layout.bounds, unit_offsets, "right") - 1
    parent_pieces = pieces.select(["doc_id", "block", "start"]).take(piece_indices)
    return (
        parent_pieces,
        parent_pieces["start"].to_numpy() + unit_offsets - layout.bounds[piece_indices],
    )


def _build_removal_rows(
    parent_pieces: pa.Table, starts: np.ndarray, n_windows
) -> pa.Table:
    """Build rows marking runs for removal. They only pass through later shuffles, so any uniform partition key works."""
    n_rows = len(parent_pieces)
    columns = [
        starts,
        pa.nulls(n_rows, pa.int64()),
        parent_pieces["block"],
        starts,
        n_windows,
        np.zeros(n_rows, bool),
    ]
    return pa.table(
        [*columns, pa.nulls(n_rows, pa.binary())], schema=_PIECE_ARROW_SCHEMA
    )


def _remove_spans(
    strategy: DedupStrategy, documents: pa.Table, runs: pa.Table
) -> pa.Table:
    ids, layout = _build_block_layout(strategy, documents)
    bounds = layout.bounds
    run_starts = runs["start"].to_numpy()
    coverage = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(coverage, run_starts, np.int32(1))
    np.add.at(
        coverage,
        run_starts + runs["n_windows"].to_numpy() + strategy.window - 1,
        np.int32(-1),
    )
    removal_mask = np.cumsum(coverage, out=coverage)[:-1] > 0

    starts, ends = find_mask_runs(removal_mask, bounds)
    span_offsets = np.searchsorted(starts, bounds)
    document_starts = np.repeat(bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - document_starts, ends - document_starts], ["start", "end"]
    )
    retained_starts, retained_ends = find_mask_runs(~removal_mask, bounds)
    segments = layout.cut(retained_starts, retained_ends)
    segment_offsets = np.searchsorted(retained_starts, bounds).tolist()
    return pa.table(
        {
            "doc_id": ids,
            "n_units": np.diff(bounds),
            "n_removed": np.diff(
                np.concatenate([[0], np.cumsum(ends - starts)])[span_offsets]
            ),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.array(
                [
                    layout.separator.join(segments[start:end])
                    for start, end in zip(segment_offsets, segment_offsets[1:])
                ],
                pa.binary(),
            ),
        }
    )


def _hash_texts(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))

"""Byte-level BPE using dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its
own bytes. Every prefix therefore has exactly one valid last token: the one that ends there and is compatible
with the last token of the preceding prefix. Backtracking through these tokens yields the encoding. Appending
bytes never changes them, so pieces in a batch can share the computation for a common prefix. Token ids
match tiktoken's output for the same ranks, without special tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, struct

from loadbay.llm.documents import column, text_bytes, limit_arrow_batch_size
from loadbay.llm.pieces import build_character_classes, find_piece_starts
from loadbay.runtime import Location, broadcast_with_code, register_module_by_value

register_module_by_value(__name__)

_NONE = -1
_NO_MERGE_RANK = 1 << 31
# Encoding is vectorized across pieces, one byte position at a time. The few longest pieces do not benefit
# from vectorization, so they are encoded individually.
_MIN_VECTORIZED_BATCH_SIZE = 64


class Tokenizer:
    """BPE tokenizer over a ranked byte vocabulary, exposed as column expressions and DataFrame transforms.

    Each task holds one batch of texts in memory and keeps no state between batches. Even very long texts are
    loaded in full. Empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        limit_arrow_batch_size(spark)
        self._encoder = broadcast_with_code(spark, PrefixEncoder(ranks))

    @classmethod
    def from_file(cls, spark: SparkSession, path: Location) -> Tokenizer:
        """Load a ``.tiktoken`` file readable by the calling process, with a base64 token and its rank per line."""
        with open(path, "rb") as vocab_file:
            pairs = (line.split() for line in vocab_file if line.strip())
            return cls(
                spark, {base64.b64decode(token): int(rank) for token, rank in pairs}
            )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null is treated as empty, and invalid UTF-8 becomes U+FFFD."""
        return self._apply(PrefixEncoder.encode_bytes, text_bytes(text), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        return self._apply(PrefixEncoder.decode, ids.cast("array<int>"), "binary")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(encoder: PrefixEncoder, texts: pa.Array) -> pa.Array:
            ids = encoder.encode_bytes(texts)
            return pa.StructArray.from_arrays(
                [ids, encoder.decode(ids)], ["ids", "decoded"]
            )

        return self._apply(
            encode_and_decode,
            text_bytes(text),
            "struct<ids: array<int>, decoded: binary>",
        )

    def edit(
        self, ids: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        """Return the token ids after replacing characters in ``[start, end)``, re-encoding only nearby text.

        ``ids`` must come from ``encode``. A null ``start`` appends, a null ``end`` inserts, and other nulls
        are treated as empty. Positions past the end of the text are clamped to its length.
        """
        edit_args = struct(
            coalesce(ids.cast("array<int>"), array()).alias("ids"),
            start.cast("long").alias("start"),
            end.cast("long").alias("end"),
            coalesce(replacement.cast("string"), lit("")).alias("replacement"),
        )

        def apply_edits(encoder: PrefixEncoder, edits: pa.Array) -> pa.Array:
            return pa.array(
                [encoder.edit(**edit) for edit in edits.to_pylist()],
                pa.list_(pa.int32()),
            )

        return self._apply(apply_edits, edit_args, "array<int>")

    def encoded(
        self, documents: DataFrame, text_column: str = "text", ids_column: str = "ids"
    ) -> DataFrame:
        """Add or overwrite ``ids_column`` with token ids, preserving all rows including duplicates."""
        return documents.withColumn(ids_column, self.encode(column(text_column)))

    def _apply(
        self,
        func: Callable[[PrefixEncoder, pa.Array], pa.Array],
        argument: Column,
        result_type: str,
    ) -> Column:
        broadcast_encoder = self._encoder

        @arrow_udf(result_type)
        def byte_level_bpe(batch: pa.Array) -> pa.Array:
            return func(broadcast_encoder.value, batch)

        return byte_level_bpe(argument)


class Merges:
    """Merge table that stores the pair forming each token and checks whether adjacent tokens are compatible.

    The check undoes both tokens' merges in reverse order. At each step, the pair at the boundary must not have
    a merge that takes priority over the next merge on either side. Ties go to the leftmost merge.
    ``reachable`` maps single bytes and tokens reachable through merges to their ranks.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._left, self._right = np.full((2, max(ranks.values()) + 1), _NONE)
        self._merged: dict[int, int] = {}
        self.reachable: dict[bytes, int] = {}
        for token, rank in sorted(
            ranks.items(), key=lambda entry: (len(entry[0]) > 1, entry[1])
        ):
            splits = (
                (self.reachable.get(token[:i]), self.reachable.get(token[i:]))
                for i in range(len(token))
            )
            merge_pair = next(
                (
                    pair
                    for pair in splits
                    if None not in pair and self.may_follow(*pair)
                ),
                None,
            )
            if merge_pair:
                self._left[rank], self._right[rank] = merge_pair
                self._merged[merge_pair[0] << 32 | merge_pair[1]] = rank
            if merge_pair or len(token) == 1:
                self.reachable[token] = rank
        self._pairs, self._ranks = pd.Index(self._merged, np.int64), np.array(
            [*self._merged.values(), _NO_MERGE_RANK]
        )

    def may_follow(self, first: int, second: int) -> bool:
        """Return whether BPE preserves the boundary between the two tokens."""
        next_rank = _NO_MERGE_RANK
        left = self._left.item
        right = self._right.item
        while self._merged.get(first << 32 | second, _NO_MERGE_RANK) >= next_rank:
            if right(first) != _NONE and (first > second or left(second) == _NONE):
                next_rank, first = first, right(first)
            elif left(second) != _NONE:
                next_rank, second = second + 1, left(second)
            else:
                return True
        return False

    def which_may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a boolean mask of compatible token pairs (vectorized ``may_follow``)."""
        is_compatible = np.zeros(len(first), bool)
        pending = np.arange(len(first))
        next_rank = _NO_MERGE_RANK
        while len(pending):
            is_compatible[pending] = is_valid = (
                self._ranks[self._pairs.get_indexer(first << 32 | second)] >= next_rank
            )
            inner_first = self._right[first]
            inner_second = self._left[second]
            split_first = (inner_first != _NONE) & (
                (first > second) | (inner_second == _NONE)
            )
            remaining = np.flatnonzero(
                is_valid & (split_first | (inner_second != _NONE))
            )
            pending = pending[remaining]
            next_rank = np.where(split_first, first, second + 1)[remaining]
            first = np.where(split_first, inner_first, first)[remaining]
            second = np.where(split_first, second, inner_second)[remaining]
        return is_compatible


class PrefixEncoder:
    """BPE encoder backed by flat arrays indexed by rank and a trie of reversed tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._kinds = build_character_classes()
        self._merges = Merges(ranks)
        reachable = self._merges.reachable
        self._unmerged = np.array(
            [rank for token, rank in ranks.items() if token not in reachable], np.int64
        )

        # Each trie node represents a token suffix and shares the index of its incoming edge; the root is _NONE.
        suffixes = sorted(
            {token[i:] for token in reachable for i in range(len(token))}, key=len
        )
        nodes = {b"": _NONE} | {suffix: node for node, suffix in enumerate(suffixes)}
        self._edges = pd.Index(
            [nodes[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        )
        self._longest, self._shorter = np.full(len(nodes), _NONE), np.full(
            len(self._tokens), _NONE
        )
        for node, suffix in enumerate(suffixes):
            parent_match = self._longest[nodes[suffix[1:]]]
            self._longest[node] = reachable.get(suffix, parent_match)
            if suffix in reachable:
                self._shorter[reachable[suffix]] = parent_match

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        piece_starts = find_piece_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts, self._kinds
        )
        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        offsets = np.flatnonzero(data >> 6 != 2)[piece_starts].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(piece_starts) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_starts, text_starts)), ids.values
        )

    def encode_bytes(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 byte string as a list of token ids."""
        return self.encode(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.values.fill_null(_NONE).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b""),
            None,
        )

    def edit(
        self, ids: list[int], start: int | None, end: int | None, replacement: str
    ) -> list[int]:
        """Apply an edit, decoding and re-encoding only the surrounding words.

        This is safe because a piece never extends from a word into the whitespace after it.
        """
        tokens = self._tokens.take(pa.array(ids, pa.int32()))
        offsets = np.cumsum([0, *pc.utf8_length(tokens.view(pa.string())).to_pylist()])
        start = offsets[-1] if start is None else min(max(start, 0), offsets[-1])
        end = start if end is None else min(max(end, start), offsets[-1])

        def decode_range(first: int, last: int) -> str:
            return b"".join(tokens[max(first, 0) : last].to_pylist()).decode(
                errors="ignore"
            )

        def is_word_boundary(index: int) -> bool:
            return (
                tokens[index].as_py()[:1].isspace()
                and not decode_range(index - 4, index)[-1:].isspace()
            )

        first = next(
            filter(is_word_boundary, range(np.searchsorted(offsets, start) - 1, 0, -1)),
            0,
        )
        last = next(
            filter(
                is_word_boundary,
                range(np.searchsorted(offsets, end, "right"), len(ids)),
            ),
            len(ids),
        )
        context = decode_range(first, last)
        reencoded = self.encode(
            [
                context[: start - offsets[first]]
                + replacement
                + context[end - offsets[first] :]
            ]
        )
        return ids[:first] + reencoded[0].as_py() + ids[last:]

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of every prefix of ``piece``, resuming from a precomputed ``prefix_table``."""
        data = np.frombuffer(piece, np.uint8)
        ends = np.arange(len(prefix_table), len(piece))
        return self._extend(
            list(prefix_table), self._longest_ending_at(data, ends, np.zeros_like(ends))
        )

    def _extend(self, table: list[int], candidates: np.ndarray) -> list[int]:
        """Extend the last-token table, given the longest candidate token ending at each subsequent byte."""
        may_follow = lru_cache(4096)(self._merges.may_follow)
        token_length = self._lengths.item
        for token in candidates.tolist():
            while token_length(token) <= len(table) and not may_follow(
                table[-token_length(token)], token
            ):
                token = self._shorter.item(token)
            table.append(token)
        return table

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as a list of token ids, using a table of the last token at every byte position."""
        sizes = pc.binary_length(pieces).to_numpy()
        data = np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)
        offsets = np.append(0, np.cumsum(sizes))
        starts, ends = offsets[:-1], offsets[1:] - 1
        size_order = np.argsort(-sizes)
        scalar_idx = size_order[:_MIN_VECTORIZED_BATCH_SIZE]
        vectorized_idx = size_order[_MIN_VECTORIZED_BATCH_SIZE:]
        table = np.zeros(len(data), np.int64)
        is_used = np.zeros(len(data), bool)

        positions = np.concatenate(
            [np.arange(0), *map(np.arange, starts[scalar_idx], ends[scalar_idx] + 1)]
        )
        table[positions] = self._longest_ending_at(
            data, positions, starts[scalar_idx].repeat(sizes[scalar_idx])
        )
        for start, end in zip(starts[scalar_idx].tolist(), ends[scalar_idx].tolist()):
            table[start : end + 1] = self._extend([], table[start : end + 1])
            while end >= start:
                is_used[end] = True
                end -= self._lengths.item(table.item(end))

        self._fill_together(table, data, starts[vectorized_idx], sizes[vectorized_idx])
        cursors = ends[vectorized_idx]
        active_starts = starts[vectorized_idx]
        while len(cursors):
            is_used[cursors] = True
            cursors = cursors - self._lengths[table[cursors]]
            cursors, active_starts = (
                cursors[cursors >= active_starts],
                active_starts[cursors >= active_starts],
            )

        # A token that is unreachable through merges is emitted only when it matches an entire piece.
        exact_matches = pc.index_in(pieces, self._tokens.take(self._unmerged))
        for piece, token in zip(
            np.flatnonzero(exact_matches.is_valid()),
            self._unmerged[exact_matches.drop_null()],
        ):
            is_used[starts[piece] : ends[piece]], table[ends[piece]] = False, token
        used = np.flatnonzero(is_used)
        return pa.ListArray.from_arrays(
            np.searchsorted(used, offsets).astype(np.int32),
            table[used].astype(np.int32),
        )

    def _fill_together(
        self, table: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Fill the last-token table for pieces sorted by descending size, computing each distinct prefix once."""
        prefix_ids = np.zeros(len(starts), np.int64)
        for depth in range(sizes.max(initial=0)):
            positions = starts[: np.count_nonzero(sizes > depth)] + depth
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids[: len(positions)] << 8 | data[positions]
            )
            ends = np.zeros(len(unique_prefixes), np.int64)
            ends[prefix_ids] = positions
            candidates = self._longest_ending_at(data, ends, ends - depth)
            pending = np.arange(len(ends))
            while len(pending := pending[self._lengths[candidates[pending]] <= depth]):
                tokens = candidates[pending]
                pending = pending[
                    ~self._merges.which_may_follow(
                        table[ends[pending] - self._lengths[tokens]], tokens
                    )
                ]
                candidates[pending] = self._shorter[candidates[pending]]
            table[positions] = candidates[prefix_ids]

    def _longest_ending_at(
        self, data: np.ndarray, ends: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Find the longest token ending at each position in ``ends``, bounded on the left by ``starts``."""
        current_nodes = np.full(len(ends), _NONE)
        active = np.arange(len(ends))
        while len(active):
            next_nodes = self._edges.get_indexer(
                current_nodes[active] << 8 | data[ends]
            )
            current_nodes[active[next_nodes != _NONE]] = next_nodes[next_nodes != _NONE]
            remaining = np.flatnonzero((next_nodes != _NONE) & (ends > starts))
            active = active[remaining]
            ends = ends[remaining] - 1
            starts = starts[remaining]
        return self._longest[current_nodes]

"""Parse one task's block of a large CSV file from a stream of Arrow batches of lines.

Between lines, the parser is in one of two states: outside any record, or inside a quoted field. Most lines leave
the state unchanged. The rest are *transition lines*, which either close the open record or show that its first
line was malformed. A transition line may also open a record itself. A block's end state and record boundaries
therefore follow from its transition lines, using the grammar of ``csv_text.split_records_with_malformed``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_SUMMARY_SCHEMA = (
    "n_lines long, n_bytes long, ends_in_cr boolean, first_line long, first_record binary, closes boolean, "
    "head_end long, head binary, tail_start long, tail binary, open_from_outside boolean, open_from_inside boolean"
)
_LINES_PER_PROBE = 1024


@dataclass(frozen=True)
class QuoteTransitions:
    """The indices (``places``) of transition lines, and whether each ``closes`` or ``opens`` a multiline record."""

    places: np.ndarray
    closes: np.ndarray
    opens: np.ndarray

    def inside_after(self, starts_in_quotes: bool) -> np.ndarray:
        """Return the quote state after each transition. A line that can close and open toggles it; others set it."""
        toggles = np.append(False, self.closes & self.opens)
        last_set_index = np.maximum.accumulate(
            np.where(toggles, 0, np.arange(len(toggles)))
        )
        n_toggles = np.cumsum(toggles)
        return (
            np.append(starts_in_quotes, self.opens)[last_set_index]
            ^ ((n_toggles - n_toggles[last_set_index]) % 2 == 1)
        )[1:]


class LineParser:
    """CSV line parser for a given separator. Lines are bytes with the LF removed and any preceding CR kept."""

    def __init__(self, sep: str):
        sep_pattern = "".join(rf"\x{byte:02x}" for byte in sep.encode())
        quoted_content = '(?:[^"]|"")*'
        # Boundaries between unquoted fields do not matter here, so consecutive ones match as a single field.
        field = rf'(?:"{quoted_content}"|[^"\r]*)'
        self._sep = sep.encode()
        self._is_record = rf"\A{field}(?:{sep_pattern}{field})*\r?\z"
        self._opens = rf'\A(?:{field}{sep_pattern})*"{quoted_content}\z'
        self._closes = rf'\A{quoted_content}"(?:{sep_pattern}{field})*\r?\z'
        self._stays_inside = rf'\A{quoted_content}(?:"(?:{sep_pattern}{field})*{sep_pattern}"{quoted_content})?\z'

    def survey(self, batches: Iterable[pa.Array], max_buffer_bytes: int) -> dict:
        """Summarize this block for adjacent blocks, covering both start states (see ``BLOCK_SUMMARY_SCHEMA``).

        The head ends with the first transition line, and the tail starts at the last. Their text is buffered, up to
        ``max_buffer_bytes``, if they could belong to a record that spans a block boundary.
        """
        batches, probe_batches = tee(batches)
        summary = {
            "n_lines": 0,
            "n_bytes": 0,
            "open_from_outside": False,
            "open_from_inside": True,
        }
        summary["first_record"] = self._first_record(probe_batches)
        del probe_batches
        buffer = _LineBuffer(max_buffer_bytes)
        for lines in batches:
            line_offset = summary["n_lines"]
            transitions = self._decide(lines)
            if (
                "first_line" not in summary
                and (is_nonempty := _match_lines(lines, r"[^\r]|\r\r")).any()
            ):
                summary["first_line"] = line_offset + is_nonempty.argmax()
            if len(transitions.places):
                first, last = transitions.places[[0, -1]]
                if "closes" not in summary:
                    head = (
                        buffer.add(lines[: first + 1]).text
                        if transitions.closes[0]
                        else None
                    )
                    summary.update(
                        closes=bool(transitions.closes[0]),
                        head_end=line_offset + first + 1,
                        head=head,
                    )
                for state_key in ("open_from_outside", "open_from_inside"):
                    summary[state_key] = bool(
                        transitions.inside_after(summary[state_key])[-1]
                    )
                summary["tail_start"] = line_offset + last
                buffer = _LineBuffer(
                    max_buffer_bytes if transitions.opens[-1] else 0
                ).add(lines[last:])
            else:
                buffer.add(lines)
            summary.update(
                n_lines=line_offset + len(lines),
                n_bytes=summary["n_bytes"] + _count_bytes(lines),
            )
            summary["ends_in_cr"] = lines[-1].as_py().endswith(b"\r")
        return summary | {"tail": buffer.text}

    def records(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield records as ``csv_text.split_records_with_malformed`` does. Input must start at a record boundary."""
        pending_batches: list[pa.Array] = []
        for lines in batches:
            transitions = self._decide(lines)
            if pending_batches and not len(transitions.places):
                pending_batches.append(lines)
                continue
            in_quotes = transitions.inside_after(bool(pending_batches))
            line_indices = transitions.places
            start = 0
            if pending_batches and transitions.closes[0]:
                start = line_indices[0] + 1
                record_lines = pa.concat_arrays([*pending_batches, lines[:start]])
                yield self._assemble(
                    record_lines, np.array([0]), np.array([len(record_lines) - 1])
                )
            else:
                yield from map(self._assemble, pending_batches)
            end = line_indices[-1] if in_quotes[-1:].any() else len(lines)
            spans = np.flatnonzero(in_quotes[:-1] & transitions.closes[1:])
            yield self._assemble(
                lines[start:end],
                line_indices[spans] - start,
                line_indices[spans + 1] - start,
            )
            pending_batches = [lines[end:]] if end < len(lines) else []
        yield from map(self._assemble, pending_batches)

    def pick(
        self, records: pa.Array, field_positions: Sequence[int], n_fields: int | None
    ) -> pa.Array:
        """Extract each record's values at the 1-based ``field_positions`` without copying or unquoting other fields.

        Missing and unquoted empty fields are null. The whole list is null for records that fall back to SQL parsing:
        those that are malformed or do not have ``n_fields`` fields, or all for a multi-byte separator or invalid UTF-8.
        """
        is_valid = ~pc.ends_with(records, "\n").to_numpy(zero_copy_only=False)
        try:
            valid_records = (
                records if is_valid.all() else records.filter(is_valid)
            ).cast(pa.string())
        except pa.ArrowInvalid:
            valid_records = []
        if len(self._sep) > 1 or not len(valid_records) or not field_positions:
            return pa.nulls(len(records), pa.list_(pa.string()))
        _, offsets, buffer = valid_records.buffers()
        offsets = np.frombuffer(offsets, np.int32)[valid_records.offset :][
            : len(valid_records) + 1
        ]
        data = np.frombuffer(buffer, np.uint8)[: offsets[-1]]
        seps = np.flatnonzero(data == self._sep[0])
        quotes = np.flatnonzero(data == ord('"'))
        if len(quotes):
            seps_per_segment = np.diff(
                np.searchsorted(seps, quotes), prepend=0, append=len(seps)
            )
            seps = seps[
                np.repeat(np.arange(len(seps_per_segment)) % 2 == 0, seps_per_segment)
            ]

        # Each field spans the bytes between two separators, clipped to its record's boundaries.
        unique_positions, output_order = np.unique(field_positions, return_inverse=True)
        first_sep_indices = np.searchsorted(seps, offsets)
        seps = np.concatenate([[-1], seps, [len(data)]], dtype=np.int32)
        sep_indices = first_sep_indices[:-1, None] + unique_positions
        bounds = np.empty((len(valid_records), len(unique_positions), 2), np.int32)
        starts = np.clip(
            seps.take(sep_indices - 1, mode="clip") + 1,
            offsets[:-1, None],
            offsets[1:, None],
        )
        ends = np.minimum(seps.take(sep_indices, mode="clip"), offsets[1:, None])
        is_quoted = (starts < ends) & (data.take(starts, mode="clip") == ord('"'))
        bounds[..., 0], bounds[..., 1] = starts + is_quoted, ends - is_quoted
        fields_and_gaps = pa.Array.from_buffers(
            pa.string(), bounds.size - 1, [None, pa.py_buffer(bounds), buffer]
        )
        value_indices = (
            np.arange(0, bounds.size, 2).reshape(starts.shape)[:, output_order].ravel()
        )
        values = fields_and_gaps.take(
            pa.array(value_indices, mask=(starts == ends)[:, output_order].ravel())
        )
        if is_quoted.any():
            values = pc.replace_substring(values, '""', '"')

        value_lists = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(output_order), dtype=np.int32), values
        )
        valid_indices = np.cumsum(is_valid) - 1
        is_extracted = (
            is_valid
            if n_fields is None
            else is_valid & (np.diff(first_sep_indices) == n_fields - 1)[valid_indices]
        )
        return (
            value_lists
            if is_extracted.all()
            else value_lists.take(pa.array(valid_indices, mask=~is_extracted))
        )

    def _first_record(self, batches: Iterable[pa.Array]) -> bytes | None:
        probes = (
            lines[i : i + _LINES_PER_PROBE]
            for lines in batches
            for i in range(0, len(lines), _LINES_PER_PROBE)
        )
        return next(
            (record.as_py() for record in chain.from_iterable(self.records(probes))),
            None,
        )

    def _decide(self, lines: pa.Array) -> QuoteTransitions:
        """Find transition lines. Lines with an odd quote count always qualify; only they can open or close a record."""
        n_quotes = pc.count_substring(lines, '"').to_numpy()
        is_odd = n_quotes % 2 == 1
        is_even = (n_quotes % 2 == 0) & (n_quotes > 0)
        line_indices = np.flatnonzero(
            is_odd | is_even & ~_match_lines(lines, self._stays_inside, is_even)
        )
        return QuoteTransitions(
            line_indices,
            *(
                _match_lines(lines, pattern, is_odd)[line_indices]
                for pattern in (self._closes, self._opens)
            ),
        )

    def _assemble(
        self,
        lines: pa.Array,
        span_starts: np.ndarray = np.arange(0),
        span_ends: np.ndarray = np.arange(0),
    ):
        """Join each inclusive span of lines into a record. Other lines are single-line records, malformed or empty."""
        span_deltas = np.zeros(len(lines) + 1, np.int8)
        span_deltas[span_starts + 1], span_deltas[span_ends + 1] = 1, -1
        record_starts = np.flatnonzero(np.cumsum(span_deltas) == 0)
        raw_records = _join_lines(lines, record_starts) if len(span_starts) else lines
        is_single_line = np.diff(record_starts) == 1
        is_malformed = is_single_line & ~_match_lines(
            raw_records, self._is_record, is_single_line
        )
        records = pc.ascii_rtrim(raw_records.view(pa.string()), "\r").view(pa.binary())
        if is_malformed.any():
            records = pc.if_else(
                is_malformed,
                pc.binary_join_element_wise(raw_records, b"", b"\n"),
                records,
            )
        return records.filter(pc.not_equal(records, b""))


class _LineBuffer:
    """A buffer of consecutive lines that discards its contents once they exceed ``max_bytes``."""

    def __init__(self, max_bytes: int):
        self._room, self._lines = max_bytes, []

    def add(self, lines: pa.Array) -> _LineBuffer:
        self._room -= _count_bytes(lines)
        self._lines = self._lines + lines.to_pylist() if self._room >= 0 else []
        return self

    @property
    def text(self) -> bytes | None:
        return b"\n".join(self._lines) if self._lines else None


def _match_lines(
    lines: pa.Array, pattern: str, mask: np.ndarray | None = None
) -> np.ndarray:
    """Return whether each line matches ``pattern``. Lines excluded by ``mask`` are False without being tested."""
    matches = np.ones(len(lines), bool) if mask is None else mask.copy()
    if matches.any():
        candidates = lines if matches.all() else lines.filter(matches)
        matches[matches.nonzero()] = pc.match_substring_regex(
            candidates, pattern
        ).to_numpy(zero_copy_only=False)
    return matches


def _join_lines(lines: pa.Array, record_starts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(record_starts.astype(np.int32), lines), b"\n"
    )


def _count_bytes(lines: pa.Array) -> int:
    return len(lines) + pc.sum(pc.binary_length(lines), min_count=0).as_py()

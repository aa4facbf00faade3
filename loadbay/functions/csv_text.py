"""SQL expressions for parsing CSV stored in a column, as whole files or chunks of complete records.

Spark's CSV reader silently accepts malformed quoting and rewrites line endings. These expressions are strict:
a field is either fully quoted or contains no quote, separator or line break. They accept and return SQL strings,
because building them through Column API calls would take longer than reading a small file.

No quantifier backtracks, so matching takes linear time and constant stack space regardless of file size.
Character runs use atomic groups, which Java matches in a tight loop.
"""

from __future__ import annotations

from loadbay.functions.sql_text import quote_text

_QUOTED = r'(?:"(?>[^"]*)")++'
_UP_TO_LINE_END = r'(?:(?>[^"\r\n]+)|"(?>[^"]*)")++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTE = quote_text('"')
_TWO_QUOTES = quote_text('""')


def strip_byte_order_mark(text: str) -> str:
    """Remove a leading byte-order mark, which is not part of the data."""
    return f"if(startswith({text}, '{_BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def is_well_formed(text: str, sep: str = ",") -> str:
    """Check that the text has no stray quote, unclosed quote or bare CR outside quotes."""
    return _matches(
        text, rf"\A{_record_pattern(sep)}(?:\r?\n{_record_pattern(sep)})*+\z"
    )


def split_records(text: str) -> str:
    """Split well-formed CSV into records without line endings, skipping empty lines."""
    return _extract_all_matches(text, _UP_TO_LINE_END)


def first_record(text: str) -> str:
    """Return the header of well-formed CSV, or null if there are no records."""
    return f"regexp_substr({text}, {quote_text(_UP_TO_LINE_END)})"


def split_records_permissive(text: str) -> str:
    """Like ``split_records``, but accept malformed CSV. An error affects only the line on which it starts."""
    return _extract_all_matches(
        text, rf"(?=[^\r\n])(?:{_record_pattern(',')}(?![^\r\n])|[^\r\n]++)"
    )


def split_records_with_malformed(text: str, sep: str = ",") -> str:
    """Split any text into well-formed records and malformed lines that start no valid record, bare CRs included.

    Only malformed lines keep their line ending, which identifies them. The text is well-formed if and only if
    there are none.
    """
    return _extract_all_matches(
        _append_line_ending(text), _record_or_malformed_pattern(sep)
    )


def first_record_or_malformed(text: str, sep: str = ",") -> str:
    """Return the first element of ``split_records_with_malformed``, or an empty string if there is none."""
    return f"regexp_extract({_append_line_ending(text)}, {quote_text(_record_or_malformed_pattern(sep))}, 0)"


def is_malformed_record(record: str) -> str:
    """Check whether an element of ``split_records_with_malformed`` is malformed."""
    return rf"endswith({record}, '\n')"


def strip_line_ending(record: str) -> str:
    """Remove the line ending, if any, from an element of ``split_records_with_malformed``."""
    return rf"if({is_malformed_record(record)}, regexp_replace({record}, r'\r?\n\z', ''), {record})"


def split_fields(record: str, sep: str = ",") -> str:
    """Split a record into fields, keeping quotes. A field that is not fully quoted ends at the next separator."""
    sep_re = _escape_separator(sep)
    quoted = _extract_all_matches(
        f"concat({record}, {quote_text(sep)})",
        rf"({_QUOTED}|(?>[^{sep_re}]*)){sep_re}",
        group=1,
    )
    return f"if(contains({record}, {_QUOTE}), {quoted}, split({record}, {quote_text(sep_re)}))"


def unquote(field: str) -> str:
    """Unquote a field from a well-formed record."""
    return (
        f"if(startswith({field}, {_QUOTE}), {_strip_enclosing_quotes(field)}, {field})"
    )


def unquote_permissive(field: str, is_valid: str = "false") -> str:
    """Unquote a possibly malformed field, treating quotes that do not enclose it as literal characters.

    The enclosing-quote check is skipped where ``is_valid`` indicates that the record is well-formed.
    """
    is_enclosed = _matches(field, rf"\A{_QUOTED}\z")
    return f"if(startswith({field}, {_QUOTE}) AND ({is_valid} OR {is_enclosed}), {_strip_enclosing_quotes(field)}, {field})"


def parse_fields_permissive(record: str, sep: str = ",") -> str:
    """Split a possibly malformed record into fields and unquote each one."""
    return f"transform({split_fields(record, sep)}, field -> {unquote_permissive('field')})"


def parse_field_value(field: str) -> str:
    """Parse a well-formed field with database semantics: unquoted empty is null, quoted empty is an empty string."""
    return f"if({field} != '', {unquote(field)}, NULL)"


def quote_if_needed(value: str, sep: str = ",") -> str:
    """Quote a value for CSV if it is empty or contains a quote, separator, line break or byte-order mark."""
    needs_quotes = _matches(
        value, rf'\A\z|["{_escape_separator(sep)}\r\n{_BYTE_ORDER_MARK}]'
    )
    return f"if({needs_quotes}, concat({_QUOTE}, replace({value}, {_QUOTE}, {_TWO_QUOTES}), {_QUOTE}), {value})"


def _matches(text: str, pattern: str) -> str:
    return f"rlike({text}, {quote_text(pattern)})"


def _extract_all_matches(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({text}, {quote_text(pattern)}, {group})"


def _escape_separator(sep: str) -> str:
    if len(sep) != 1 or sep in '"\r\n' or sep.isalnum():
        raise ValueError(
            f"a separator is one character, and no letter, digit, quote or line end: {sep!r}"
        )
    return sep if sep in ",;" else f"\\{sep}"


def _record_pattern(sep: str) -> str:
    """Build the regex for one record. Adjacent unquoted fields match as one run, as their boundaries are not needed."""
    sep_re = _escape_separator(sep)
    unquoted = r'(?>[^"\r\n]*)'
    return (
        rf"{unquoted}(?:(?<![^{sep_re}\r\n]){_QUOTED}(?![^{sep_re}\r\n]){unquoted})*+"
    )


def _record_or_malformed_pattern(sep: str) -> str:
    return rf"(?!\r?\n|\z)(?:{_record_pattern(sep)}(?=\r?\n)|(?>[^\n]*)\n)"


def _append_line_ending(text: str) -> str:
    """Append CRLF rather than LF, so that a trailing CR is still detected as a bare CR."""
    return rf"concat({text}, '\r\n')"


def _strip_enclosing_quotes(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes. Slicing by bytes avoids counting characters."""
    return f"replace(string(substr(binary({field}), 2, octet_length({field}) - 2)), {_TWO_QUOTES}, {_QUOTE})"

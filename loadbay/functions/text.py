"""Tokenization, stop word removal and keyword matching for review text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, lower, rtrim, split, when

from loadbay.functions.sql_text import build_in_predicate, quote_name

POSITIVE_KEYWORD = "good"

_SEPARATORS = " \t\n\x0b\f\r"


def split_words(text: Column) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character."""
    return split(lower(text), f"[{_SEPARATORS}]")


def tokenize(text: Column) -> Column:
    """Tokenize with ``split_words``, dropping trailing empty tokens. Punctuation is preserved.

    Matches MLlib's ``Tokenizer``, except that null input returns null instead of raising an error.
    """
    trimmed = rtrim(text, lit(_SEPARATORS))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array().cast("array<string>")).otherwise(
        split_words(trimmed)
    )


def remove_stop_words(tokens_col: str, stop_words: Iterable[str]) -> Column:
    """Remove the lowercase ``stop_words`` from a token array column, ignoring token case.

    Unlike ``array_except``, this preserves order and duplicates.
    """
    is_stop_word = build_in_predicate("lower(token)", stop_words)
    return expr(f"filter({quote_name(tokens_col)}, token -> NOT {is_stop_word})")


def is_term(token_col: str, stop_words: Iterable[str]) -> Column:
    """Check that the lowercase token in ``token_col`` is neither empty nor a stop word."""
    return ~expr(build_in_predicate(quote_name(token_col), ["", *stop_words]))


def contains_keyword(text: Column, keyword: str = POSITIVE_KEYWORD) -> Column:
    """Check raw text for a case-sensitive substring: ``goodbye`` and ``not good`` match, ``Good`` does not."""
    return text.contains(keyword)


def case_flag(
    condition: Column, true_value: object = True, false_value: object = False
) -> Column:
    """Return ``true_value`` where the condition is true and ``false_value`` where it is false or null."""
    return when(condition, true_value).otherwise(false_value)


def bool_to_int(flag: Column) -> Column:
    """Convert true to 1, and false or null to 0."""
    return case_flag(flag, 1, 0)


def keyword_flag(text: Column, keyword: str = POSITIVE_KEYWORD) -> Column:
    """Return 1 if the review contains the keyword and 0 otherwise, including for null text."""
    return bool_to_int(contains_keyword(text, keyword))

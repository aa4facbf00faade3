"""Test strict type conversions against Python references and boundary values."""

import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from loadbay.functions import values
from loadbay.runtime import session_settings
from tests.building import create_df
from tests.comparing import collect_rows


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def convert(spark, request):
    """Return a function that applies a conversion and maps each input string to its result."""

    def apply_conversion(conversion, texts):
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            df = create_df(spark, "text string", zip(texts))
            return dict(collect_rows(df.select("text", conversion(col("text")))))

    return apply_conversion


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_parse_integer_matches_reference(convert):
    def expected(text):
        well_formed = re.fullmatch(r" *[+-]?[0-9]+ *", text)
        return int(text) if well_formed and -(2**31) <= int(text) < 2**31 else None

    edge_cases = [
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 40 + "7",
    ]
    texts = generate_all_strings(" +-07.\t\n１", 4) + edge_cases
    assert convert(values.parse_integer, texts) == {
        text: expected(text) for text in texts
    }


def test_parse_decimal_rounds_half_away_from_zero(convert):
    def expected(text):
        if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
            return None
        rounded = Decimal(text).quantize(Decimal("0.001"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 100_000 else None

    edge_cases = [
        "-2.5545",
        "99999.9994",
        "99999.9995",
        "0." + "4" * 60,
        "0" * 60 + "1",
        "NaN",
    ]
    texts = generate_all_strings(" -05.e", 5) + edge_cases
    actual = convert(lambda text: values.parse_decimal(text, "decimal(8,3)"), texts)
    assert actual == {text: expected(text) for text in texts}


def test_parse_timestamp_matches_reference(convert):
    def expected(text):
        match = re.fullmatch(
            r"(\d\d?)/(\d\d?)/(\d{4}) +(\d\d?):(\d\d?)", text, re.ASCII
        )
        try:
            month, day, year, hour, minute = map(int, match.groups())
            return datetime(year, month, day, hour, minute)
        except (AttributeError, ValueError):
            return None

    days = ["3/12", "03/2", "2/29", "2/30", "10/10", "13/1", "0/1", "001/1", " 1/1"]
    years = ["2023", "2024", "1582", "0001", "0000", "23", "12023"]
    times = [
        " 2:30",
        "  08:5",
        " 24:00",
        " 1:60",
        " 1:05:00",
        " 1:05 ",
        " 1:05\n",
        "T1:05",
        "",
    ]
    texts = [
        f"{day}/{year}{time}"
        for day, year, time in itertools.product(days, years, times)
    ]
    texts += ["", "2023-03-12 02:30"]
    assert convert(values.parse_timestamp, texts) == {
        text: expected(text) for text in texts
    }


def test_format_timestamp_preserves_time_in_dst_gap(convert):
    expected = {
        "3/12/2023 2:30": "2023-03-12 02:30",
        "1/2/0033 8:5": "0033-01-02 08:05",
    }
    assert (
        convert(
            lambda text: values.format_timestamp(values.parse_timestamp(text)), expected
        )
        == expected
    )


def test_varchar_length_counts_code_points_and_truncates_only_spaces(convert):
    expected = {
        None: None,
        "": "",
        "😀😀": "😀😀",
        "é   ": "é ",
        "abc": None,
        "ab\t": None,
        "  a": None,
    }
    assert (
        convert(lambda text: values.enforce_varchar_length(text, 2), expected)
        == expected
    )


def test_format_decimal_omits_exponent_and_trailing_zeros(convert):
    expected = {
        "0": "0",
        "1200": "1200",
        "0.50": "0.5",
        "-1e-18": "-0.000000000000000001",
    }
    assert (
        convert(
            lambda text: values.format_decimal(text.cast("decimal(38,18)")), expected
        )
        == expected
    )

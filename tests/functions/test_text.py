"""Tests for the keyword flag, and for tokenization and stop word removal against MLlib."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col, lit

from loadbay.functions import text
from loadbay.functions.missing import MISSING_MARKERS, is_missing
from tests.building import create_df
from tests.comparing import collect_rows

TEXT_FRAGMENTS = [
    "The",
    "it.",
    "not",
    "don't",
    "ÉTÉ",
    "İ",
    "😀",
    "x",
    *" \t\n\x0b\f\r\xa0",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join), min_size=150
    )
)
def test_tokens_match_mllib(spark, reviews):
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    df = create_df(spark, "review string", zip(["", " ", " a", "a  b ", *reviews]))
    df = Tokenizer(inputCol="review", outputCol="their_tokens").transform(df)
    df = StopWordsRemover(inputCol="their_tokens", outputCol="their_terms").transform(
        df
    )
    df = df.withColumn("tokens", text.tokenize(col("review")))
    df = df.withColumn("terms", text.remove_stop_words("tokens", stop_words))
    assert collect_rows(df.select("tokens", "terms")) == collect_rows(
        df.select("their_tokens", "their_terms")
    )


def test_null_input_returns_null_tokens(spark):
    df = create_df(spark, "review string", [(None,)]).select(
        text.tokenize(col("review")).alias("tokens")
    )
    assert collect_rows(
        df.select("tokens", text.remove_stop_words("tokens", ["the"]))
    ) == [(None, None)]


def test_stop_words_support_special_characters(spark):
    words = ["it's", "a\\b", "${env:HOME}", "x"]
    df = spark.range(1).select(lit(words).alias("tokens"))
    filtered_tokens = text.remove_stop_words(
        "tokens", [word.lower() for word in words[:3]]
    )
    assert collect_rows(df.select(filtered_tokens)) == [(["x"],)]


def test_keyword_flag_matches_case_sensitive_substring(spark):
    expected = {"goodbye": 1, "not good": 1, "Good": 0, "go od": 0, "": 0, None: 0}
    df = create_df(spark, "review string", zip(expected))
    assert (
        dict(collect_rows(df.select("review", text.keyword_flag(col("review")))))
        == expected
    )


def test_missing_markers_require_exact_match(spark):
    expected = {
        None: True,
        **dict.fromkeys(MISSING_MARKERS, True),
        "na": False,
        " NA": False,
        " ": False,
    }
    df = create_df(spark, "value string", zip(expected))
    assert dict(collect_rows(df.select("value", is_missing("value")))) == expected

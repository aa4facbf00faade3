import base64
import itertools
import os
import random
import sys
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loadbay.llm.bpe import PrefixEncoder, Tokenizer
from loadbay.llm.pieces import SPLIT_PATTERN
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab'stlrevmd 1é漢.!\n\t\xa0\x1c\x85\u3000", max_size=30
) | st.text(max_size=30)


def load_ranks(filename):
    lines = (Path(os.environ["TOKENIZER_DIR"]) / filename).read_bytes().splitlines()
    return {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = load_ranks(request.param)
    return PrefixEncoder(ranks), make_tiktoken_encoding(ranks)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_token_ids_match_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(texts).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_short_whitespace_and_contraction_sequences_match_tiktoken(encoders):
    encoder, reference = encoders
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("'slre \n1.", repeat=n)
    ]
    assert encoder.encode(texts).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_token_without_merges_only_matches_whole_piece():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 257}
    texts = ["xyz", "abxyz", "ab.xyz.xy"]
    assert PrefixEncoder(ranks).encode(texts).to_pylist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_concatenated_tokens_and_long_runs_match_tiktoken(encoders):
    encoder, reference = encoders
    rng = random.Random(0)
    texts = [
        reference.decode(rng.sample(range(50_000), 4)).replace(" ", "")
        for _ in range(5000)
    ]
    texts += [
        pattern * n
        for pattern in ("a", " ", "\n", "=", "-", "0", "ab", "ha", ".")
        for n in (*range(1, 70), 5000)
    ]
    assert encoder.encode(texts).to_pylist() == reference.encode_ordinary_batch(texts)


def test_unicode_splitting_matches_tiktoken(encoders):
    encoder, reference = encoders
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    for start in range(0, 0x40000, 4096):
        text = "".join(
            f"{character}'s" for character in characters[start : start + 4096]
        )
        assert encoder.encode([text]).to_pylist() == [reference.encode_ordinary(text)]


@settings(max_examples=500, deadline=None)
@given(
    text=EDGE_CASE_TEXT_STRATEGY,
    start=st.integers(0, 32),
    length=st.integers(0, 4),
    replacement=EDGE_CASE_TEXT_STRATEGY,
)
def test_edit_matches_full_reencoding(encoders, text, start, length, replacement):
    encoder, reference = encoders
    edited_ids = encoder.edit(
        reference.encode_ordinary(text), start, start + length, replacement[:3]
    )
    assert edited_ids == reference.encode_ordinary(
        text[:start] + replacement[:3] + text[start + length :]
    )


def test_last_tokens_resumes_from_prefix_table(encoders):
    encoder, _ = encoders
    piece = b"internationalisationsofthetokenizers" * 9
    full_table = encoder.last_tokens(piece)
    for prefix_length in range(0, len(piece), 7):
        assert encoder.last_tokens(piece[:prefix_length]) == full_table[:prefix_length]
        assert encoder.last_tokens(piece, full_table[:prefix_length]) == full_table


def test_documents_round_trip(spark):
    ranks = load_ranks("byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer(spark, ranks)
    reference = make_tiktoken_encoding(ranks)
    rows = make_edge_case_rows() + [
        (1, generate_text(1, 200_000)),
        (2, "<|endoftext|> it's"),
        (2, "<|endoftext|> it's"),
        (None, "x"),
    ]
    encoded_df = tokenizer.encoded(documents(spark, rows))
    appended_ids = tokenizer.edit(col("ids"), lit(None), lit(None), lit("ing"))
    assert_same_rows(
        encoded_df.select("doc_id", "ids", tokenizer.decode(col("ids")), appended_ids),
        [
            (
                doc_id,
                reference.encode_ordinary(text),
                text.encode(),
                reference.encode_ordinary(text + "ing"),
            )
            for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
        ],
    )
    assert tokenizer.encoded(documents(spark, [])).count() == 0

    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None],), ([60_000],), ([-1],), ([64],)], "ids array<int>"
    )
    assert_same_rows(
        ids_df.select(tokenizer.decode(col("ids"))), [(None,)] * 4 + [(b"",), (b"a",)]
    )

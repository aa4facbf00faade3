import hashlib
import re
from collections import defaultdict

import pytest

from loadbay.llm.exact_dedup import find_exact_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for position, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), position == ids.index(
                canonical_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block_bytes", [4, 1024])
def test_groups_match_brute_force(spark, block_bytes):
    texts = [
        "abcd",
        "abcdabcd",
        "abcdabcdabcd",
        "abcdefgh",
        "efghabcd",
        "abcdefg",
        "a b",
        "a\t\n b",
        " a b",
        "a b ",
    ]
    rows = [(i, text) for i, text in enumerate(texts * 2)] + make_edge_case_rows()
    rows += [
        (100, "twice the same row"),
        (100, "twice the same row"),
        (100, "another text"),
        (None, "abcd"),
    ]
    rows += [(None, "only without an id"), (None, "only without an id")]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=block_bytes)
    assert_same_rows(result_df.drop("identity"), reference_duplicate_groups(rows))


def test_handles_skewed_group_and_very_long_texts(spark):
    long_text = generate_text(1, 200_000)
    rows = [(i, "the same everywhere") for i in range(3000)]
    rows += [
        (5000, long_text),
        (5001, long_text.replace(" ", "  ")),
        (5002, long_text[:-1] + "!"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=2**18)
    assert_same_rows(result_df.drop("identity"), reference_duplicate_groups(rows))


def test_identity_names_are_dense_ranks_regardless_of_partitioning(spark):
    rows = [(i, "dcbae"[i % 5]) for i in range(200)]
    for partitions in (1, 7):
        result_df = find_exact_duplicates(documents(spark, rows, partitions)).select(
            "doc_id", "identity.name"
        )
        assert dict(collect_rows(result_df)) == {
            i: "abcde".index(text) + 1 for i, text in rows
        }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0

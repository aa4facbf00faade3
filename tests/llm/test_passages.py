"""Test both passage deduplication operators against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import count_min
from loadbay.llm.substring_dedup import remove_repeated_windows
from loadbay.llm.suffix_dedup import longest_previous_factors, remove_later_copies
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return [(start, end) for start, end in zip(boundaries[::2], boundaries[1::2])]


def plain_windows(rows, n):
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + n])
        for _, words in tokenized_rows
        for i in range(len(words) - n + 1)
    )
    for doc_id, words in tokenized_rows:
        removal_mask = [False] * len(words)
        for i in range(len(words) - n + 1):
            if ngram_counts[tuple(words[i : i + n])] > 1:
                removal_mask[i : i + n] = [True] * n
        deduplicated = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removal_mask), mask_to_spans(
            removal_mask
        ), deduplicated.decode()


def plain_later_copies(rows, n):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (-1 if row[0] is None else row[0], row[1] or "")
    ):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for i in range(len(data) - n + 1):
            if data[i : i + n] in seen:
                removal_mask[i : i + n] = [True] * n
            seen.add(data[i : i + n])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), mask_to_spans(
            removal_mask
        ), deduplicated


def collect_with_span_tuples(df):
    return [
        (*row[:3], [(span["start"], span["end"]) for span in row[3]], row[4])
        for row in collect_rows(df)
    ]


def make_rows_with_duplicates():
    passage = generate_text(1, 60)
    rng = random.Random(2)
    rows = [
        (
            i,
            f"{generate_text(100 + i, rng.randrange(50))} {passage} {generate_text(200 + i, 20)}",
        )
        for i in range(40)
    ]
    rows += [
        (50, generate_text(3, 300)),
        (51, generate_text(3, 300).replace(" ", "\n\t")),
        (52, generate_text(4, 300)),
    ]
    rows += [
        (53, "ha " * 500),
        (54, "é" * 400),
        (55, f"{generate_text(5, 80)} {generate_text(5, 80)}"),
        (56, generate_text(6, 900, 2)),
    ]
    # A passage split across adjacent documents must not match the complete passage.
    rows += [
        (60, generate_text(7, 36)[:90]),
        (61, generate_text(7, 36)[90:]),
        (62, generate_text(7, 36)),
    ]
    rows += [
        (70, generate_text(8, 50)),
        (70, generate_text(8, 50)),
        (70, generate_text(9, 50)),
        (None, generate_text(4, 100)),
    ]
    return rows + make_edge_case_rows()


CASES = [
    (remove_repeated_windows, plain_windows, 35),
    (remove_repeated_windows, plain_windows, 1),
    (remove_later_copies, plain_later_copies, 100),
    (remove_later_copies, plain_later_copies, 7),
]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2000, "crowded_anchor": 3}])
@pytest.mark.parametrize("operator, plain, window", CASES)
def test_injected_duplicates_and_edge_cases_match_brute_force(
    spark, operator, plain, window, sizes
):
    rows = make_rows_with_duplicates()
    assert_same_rows(
        collect_with_span_tuples(operator(documents(spark, rows), window, **sizes)),
        plain(rows, window),
    )


@pytest.mark.parametrize("operator, plain, window", CASES[::2])
def test_very_long_texts_match_brute_force(spark, operator, plain, window):
    long_text = generate_text(1, 90_000, 10**6)
    rows = [
        (1, long_text),
        (2, f"{generate_text(2, 500)} {long_text[100_000:500_000]} {'ha ' * 30_000}"),
    ]
    assert_same_rows(
        collect_with_span_tuples(operator(documents(spark, rows), window)),
        plain(rows, window),
    )


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_later_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = remove_later_copies(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    partitions = [keys[:30_000], keys[29_000:], np.repeat(keys[:1], 70_000)]
    sketches = [
        count_min.build_partition_sketch(partition_id, partition_keys, 1)
        for partition_id, partition_keys in enumerate(partitions)
    ]
    merged_counts = count_min._merge_shard(count_min.pa.concat_tables(sketches))
    estimates = count_min.look_up(partitions[0], 1, merged_counts.slice(0, 1))
    assert estimates[0] == count_min.MAX_COUNT
    assert (estimates[29_000:] >= 2).all() and (estimates >= 1).all()
    assert (estimates[1:29_000] > 1).mean() < 0.01


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), min_size=6, max_size=60).map(bytes),
    st.integers(1, 6),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    def common_prefix_length(i, j):
        return next((n for n in range(depth) if data[i + n] != data[j + n]), depth)

    starts = np.arange(len(data) - depth + 1)
    expected = [
        max((common_prefix_length(i, j) for j in range(i)), default=0) for i in starts
    ]
    assert longest_previous_factors(data, starts, depth).tolist() == expected

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import lexical_search
from loadbay.llm.k2_treap import K2Treap, build_levels
from loadbay.llm.lexical_search import TERM, LexicalIndex, build_index
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

GRID_STRATEGY = st.dictionaries(
    st.tuples(st.integers(0, 20), st.integers(0, 40)), st.integers(0, 6), min_size=1
)


def extract_terms(text):
    return re.findall(TERM, (text or "").encode().lower().decode())


def reference_ranking(rows, queries, k):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if doc_id is not None and extract_terms(text)
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id].update(
            extract_terms(text) if query_id is not None else ()
        )

    def score(terms, counts):
        length_norm = 10 + 90 * counts.total() * n_documents // n_terms
        weights = {
            term: math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term, weight in weights.items()
        )

    for query_id, terms in query_terms.items():
        top_k = sorted(
            (-score(terms & counts.keys(), counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def build_treap(grid):
    return K2Treap(
        build_levels(*np.array([(*cell, weight) for cell, weight in grid.items()]).T)
    )


@settings(max_examples=200, deadline=None)
@given(grid=GRID_STRATEGY)
def test_treap_stores_each_point_once_with_max_weight_at_root(grid):
    treap = build_treap(grid)
    assert sorted(zip(zip(treap.rows, treap.columns), treap.weights)) == sorted(
        grid.items()
    )
    assert treap.weights[0] == max(grid.values())


@settings(max_examples=300, deadline=None)
@given(grid=GRID_STRATEGY, k=st.integers(1, 4), data=st.data())
def test_top_k_returns_highest_scoring_columns(grid, k, data):
    query_strategy = st.dictionaries(
        st.sampled_from([row for row, _ in grid]), st.integers(0, 3), min_size=1
    )
    queries = data.draw(st.lists(query_strategy, min_size=1, max_size=4))
    expected = []
    for query_id, query in enumerate(queries):
        scores = [
            (
                -sum(weight * grid.get((row, col), 0) for row, weight in query.items()),
                col,
            )
            for col in range(41)
        ]
        expected += [
            [query_id, col, -neg_score]
            for neg_score, col in sorted(scores)[:k]
            if neg_score
        ]
    query_entries = np.array(
        [
            (query_id, *entry)
            for query_id, query in enumerate(queries)
            for entry in query.items()
        ]
    )
    assert build_treap(grid).top_k(*query_entries.T, k).tolist() == expected


def test_top_k_prunes_low_scoring_ranges():
    grid = {(0, col): 1 + col % 5 for col in range(4096)} | {
        (3000, col): 900 for col in (7, 2000, 4000)
    }
    treap = build_treap(grid)
    result = treap.top_k(np.array([0, 0]), np.array([0, 3000]), np.array([1, 10]), 3)
    assert sorted(result[:, 1]) == [7, 2000, 4000] and treap.n_opened < 50


def test_score_threshold_prunes_ranges_and_is_inclusive():
    grid = {(0, col): 1 + col % 5 for col in range(4096)} | {(0, 77): 9}
    thresholded = build_treap(grid)
    baseline = build_treap(grid)
    query_entries = np.array([[0, 1], [0, 0], [1, 1]])
    assert thresholded.top_k(*query_entries, 3, floors=np.array([9, 10])).tolist() == [
        [0, 77, 9]
    ]
    assert (
        len(baseline.top_k(*query_entries, 3)) == 6
        and 10 * thresholded.n_opened < baseline.n_opened
    )


@pytest.mark.parametrize("held_answers", [1 << 20, 5])
def test_ties_break_by_smallest_id_across_shards_in_one_task(
    spark, tmp_path, monkeypatch, held_answers
):
    monkeypatch.setattr(lexical_search, "_HELD_ANSWERS", held_answers)
    rows = [(i, f"tied {generate_text(i % 40, 3, 30)} only{i}") for i in range(200)]
    queries = [
        (1, "tied"),
        (2, "w1 w2 tied"),
        (3, "only199 only198 only197 only0"),
        (4, "only100"),
    ]
    descending_df = documents(spark, rows, partitions=1).sortWithinPartitions(
        "doc_id", ascending=False
    )
    index = build_index(descending_df, tmp_path / "index", shard_bytes=5000)
    assert index.shards.count() == 10 and index.shards.rdd.getNumPartitions() == 1
    result_df = index.search(
        documents(spark, queries), 3, id_column="doc_id", block_terms=5
    )
    assert_same_rows(result_df, reference_ranking(rows, queries, 3))


@pytest.mark.parametrize("shard_bytes, block_terms", [(1 << 22, 65_536), (6000, 700)])
def test_search_matches_brute_force(spark, tmp_path, shard_bytes, block_terms):
    rows = [(i, f"The {generate_text(i, 1 + i % 70, 300)}") for i in range(400)]
    rows += [
        (500 + i, "the same-words, in_many COPIES") for i in range(200)
    ] + make_edge_case_rows()
    rows += [(900, generate_text(9, 150_000)), rows[3], (3, "w1 w2"), (None, "one w1")]
    queries = [
        (i, generate_text(1000 + i, 1 + i % 12, 400)) for i in range(30)
    ] + make_edge_case_rows()
    queries += [
        (40, "copies Copies"),
        (41, "the"),
        (42, "absent"),
        (43, generate_text(2, 3000)),
        (0, "one"),
        (None, "one"),
    ]

    build_index(documents(spark, rows), tmp_path / "index", shard_bytes=shard_bytes)
    index = LexicalIndex.load(spark, tmp_path / "index")
    result_df = index.search(
        documents(spark, queries + queries[:2]),
        7,
        id_column="doc_id",
        block_terms=block_terms,
    )
    assert_same_rows(result_df, reference_ranking(rows, queries, 7))


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, None), (2, "?!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, tmp_path, rows, items):
    index = build_index(documents(spark, rows), tmp_path / "index")
    assert index.search(documents(spark, items), 3, id_column="doc_id").count() == 0

import random
from itertools import combinations

import pytest
import xxhash

from loadbay.llm.simhash import find_similar_fingerprint_pairs, find_near_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_components_match_brute_force(spark):
    base_words = generate_text(1, 1500).split()
    rows = [(i, " ".join(base_words[: 1500 - 6 * i])) for i in range(40)]
    rows += [
        (50 + i, generate_text(10 + i, 200)) for i in range(10)
    ] + make_edge_case_rows()
    rows += [
        (70, generate_text(10, 200).upper()),
        (70, generate_text(10, 200).upper()),
        (None, generate_text(11, 200)),
    ]
    rows += [
        (80, "one two"),
        (81, "ONE\ttwo"),
        (82, "É e"),
        (83, "é e"),
        (84, generate_text(2, 40_000)),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min(rows[member][0] for member in component if rows[member][0] is not None)
        for component in components
    ]
    assert any(
        len({fingerprints[member] for member in component}) > 2
        for component in components
    )
    expected = [
        (row[0], signed(bits), min_id)
        for row, bits, min_id in zip(rows, fingerprints, min_ids)
    ]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "distance, crowded", [(0, 1024), (1, 4), (2, 1024), (2, 4), (3, 40), (4, 1024)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, crowded):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres
        for _ in range(60)
    }
    df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints] * 2, "fingerprint long"
    )
    actual_pairs = {
        frozenset(pair)
        for pair in collect_rows(find_similar_fingerprint_pairs(df, distance, crowded))
    }
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert actual_pairs == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0

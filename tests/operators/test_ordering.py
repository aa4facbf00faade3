"""Test ranks, running totals and as-of joins against pure Python, with groups that span partitions."""

import random

import pytest
from pyspark.sql.functions import desc

from loadbay.operators import ordering
from loadbay.runtime import session_settings
from tests.building import create_df
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def many_slices(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 7,
    }
    with session_settings(spark, settings):
        yield


def test_running_totals(spark):
    rng = random.Random(1)
    counts = {
        (rng.choice(["hot", "hot", "a", None]), rng.randrange(60)): rng.randrange(4)
        for _ in range(200)
    }
    expected = [
        (
            group,
            value,
            n,
            sum(m for (g, v), m in counts.items() if g == group and v < value),
            sum(m for (g, _), m in counts.items() if g == group),
        )
        for (group, value), n in counts.items()
    ]
    histogram_df = create_df(
        spark, "g string, v int, n bigint", [(*key, n) for key, n in counts.items()]
    )
    assert_same_rows(
        ordering.add_running_totals(histogram_df, ["g"], "v", "n"), expected
    )


def test_ties_share_rank_across_partitions(spark):
    values = [5] * 40 + list(range(30)) + [29, 29]
    ranked_df = ordering.rank_descending(
        create_df(spark, "k int, v int", enumerate(values)), "v", "k", "rank"
    )
    expected = [
        (k, v, 1 + sum(other > v for other in values)) for k, v in enumerate(values)
    ]
    assert_same_rows(ranked_df, expected)


def test_row_numbers_are_consecutive(spark):
    numbered_df = ordering.number_rows(spark.range(100), [desc("id")], "position")
    assert_same_rows(numbered_df, [(i, 100 - i) for i in range(100)])


def test_as_of_join(spark):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "b", "c"]
    rows = [(rng.choice([*keys, "alone"]), rng.randrange(50)) for _ in range(300)] + [
        ("hot", 25)
    ] * 80
    events = [
        (rng.choice(keys), rng.randrange(5, 45, 9), rng.choice([None, 1, 2]))
        for _ in range(25)
    ]

    def get_latest_event(key, as_of_time):
        candidates = [
            (t, detail) for k, t, detail in events if k == key and t <= as_of_time
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or 0),
            default=(None, None),
        )

    joined_df = ordering.as_of_join(
        create_df(spark, "k string, t int", rows),
        create_df(spark, "k string, t int, detail int", events),
        ["k"],
        "t",
        "match",
    )
    assert_same_rows(
        joined_df.select("k", "t", "match.*"),
        [(*row, *get_latest_event(*row)) for row in rows],
    )

"""Test connected components against a pure-Python reference implementation."""

import random

from loadbay.operators import components
from loadbay.runtime import session_settings
from tests.building import create_df
from tests.comparing import assert_same_rows


def search(edges):
    groups = []
    for edge in map(set, edges):
        overlapping_groups = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping_groups)
        ]
    return [(node, min(group)) for group in groups if len(group) > 1 for node in group]


def test_finds_chains_stars_and_cycles_across_partitions(spark):
    nodes = [f"n{i}" for i in range(300)] + ["😀", "\ufffd", ""]
    random.Random(4).shuffle(nodes)
    chain = list(zip(nodes[:150], nodes[1:151]))
    star = [(nodes[151], node) for node in nodes[152:280]]
    cycle = list(zip(nodes[280:], nodes[281:] + nodes[280:281]))
    edges = chain + star + cycle + chain[:5] + [("self", "self")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        components_df = components.connected_components(
            create_df(spark, "a string, b string", edges)
        )
    assert_same_rows(components_df, search(edges))


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(
        components.connected_components(create_df(spark, "a string, b string", [])), []
    )

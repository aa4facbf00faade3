"""Test broadcast and salted lookup joins against a pure-Python reference."""

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from loadbay.operators.joins import join_lookup
from loadbay.runtime import session_settings
from tests.building import create_df
from tests.comparing import assert_same_rows

ROWS = [(key, i) for i, key in enumerate(["hot", None, "hot", "a", "", "lonely"] * 40)]
LOOKUP = {"hot": 1, None: 2, "a": None, "": 4, "unused": 5}


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_matches_reference_join(spark, request, how, nulls_match, salted):
    if salted:
        request.getfixturevalue("nothing_is_broadcast")
    matched = [
        row for row in ROWS if row[0] in LOOKUP and (nulls_match or row[0] is not None)
    ]
    unmatched = [row for row in ROWS if row not in matched]
    joined = [(*row, LOOKUP[row[0]]) for row in matched]
    expected = {
        "inner": joined,
        "left": joined + [(*row, None) for row in unmatched],
        "semi": matched,
        "anti": unmatched,
    }
    df = create_df(spark, "key string, at int", ROWS)
    lookup_df = create_df(spark, "key string, value int", LOOKUP.items())
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, nulls_match), expected[how]
    )


def test_skewed_key_is_split_across_partitions(spark, nothing_is_broadcast):
    df = spark.range(0, 40_000, numPartitions=8).select(
        least("id", lit(100)).alias("key")
    )
    lookup_df = spark.range(101).select(
        col("id").alias("key"), col("id").alias("value")
    )
    joined_df = join_lookup(df, lookup_df, ["key"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_sizes) == 40_000
    assert max(row["count"] for row in partition_sizes) < 39_000


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")

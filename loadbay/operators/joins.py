"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from loadbay.operators.sketches import frequent_values
from loadbay.operators.snapshots import Snapshot, materialize, create_snapshot
from loadbay.runtime import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_HOT_KEY_COUNT_ERROR = 0.001


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Snapshot,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``join_keys``; ``how`` is inner, left, semi or anti.

    The lookup is materialized first to estimate its size. A small lookup is broadcast to avoid
    shuffling ``rows``. A large one uses a sort-merge join, with hot keys salted in proportion to
    their frequency. Detecting hot keys takes an extra scan of ``rows``, so set ``costly_rows`` to
    materialize an expensive input instead of computing it twice.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    snapshot = lookup if isinstance(lookup, Snapshot) else create_snapshot(lookup)
    right = (
        snapshot.rows.select(*join_keys) if how in ("semi", "anti") else snapshot.rows
    )
    if snapshot.n_bytes <= BROADCAST_LIMIT_BYTES:
        return join_on(rows, broadcast(right), join_keys, how, nulls_match)

    rows = materialize(rows) if costly_rows else rows
    hot_keys = _find_hot_keys(rows, join_keys)
    salted = _with_salt_count(rows, hot_keys, join_keys).withColumn(
        "_salt", spark_partition_id() % col("_n_salts")
    )
    replicated = _with_salt_count(right, hot_keys, join_keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
    )
    left = salted.drop("_n_salts")
    right = replicated.drop("_n_salts").hint("merge")
    return join_on(left, right, [*join_keys, "_salt"], how, nulls_match).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, preserving the left column order. ``nulls_match`` makes the join null-safe."""
    key_aliases = {key: f"_right_{key}" for key in join_keys}
    equality_op = " <=> " if nulls_match else " = "
    condition = reduce(
        operator.and_, (expr(equality_op.join(pair)) for pair in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with more rows than an average shuffle partition."""
    key_counts = frequent_values(
        rows, xxhash64(*join_keys), _MAX_HOT_KEYS, _HOT_KEY_COUNT_ERROR
    )
    row_fraction = col("approx_count") / col("n_rows")
    n_salts = ceil(row_fraction * get_shuffle_partitions(rows.sparkSession)).cast("int")
    return materialize(
        key_counts.select(
            col("value").alias("_key_hash"), n_salts.alias("_n_salts")
        ).where("_n_salts > 1")
    )


def _with_salt_count(
    rows: DataFrame, hot_keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    hashed = rows.withColumn("_key_hash", xxhash64(*join_keys))
    return (
        join_on(hashed, broadcast(hot_keys), ["_key_hash"], "left")
        .withColumn("_n_salts", coalesce("_n_salts", lit(1)))
        .drop("_key_hash")
    )

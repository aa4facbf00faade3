"""Exact text deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and each block is assigned a "name": its dense rank among all blocks.
Adjacent ranks are then paired and ranked again, until each text is reduced to a single rank. Two texts end
with the same rank at the same level if and only if they are equal, so collisions are impossible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lag,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from loadbay.llm.documents import select_ids_and_bytes
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import materialize, create_snapshot
from loadbay.runtime import (
    session_settings,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_SPACES = re.compile(b"  +")
_SAMPLED_KEYS = 20_000

# The digest only distinguishes rows that share an id. Text equality is determined by the ranks alone.
_PART_SCHEMA = "doc_id long, digest binary, place long, n_places long, n_rows long"
_RANKED_PART_SCHEMA = (
    f"{_PART_SCHEMA}, slice int, rank long, first_key binary, last_key binary"
)


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1024,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and the group's ``identity``, a struct of ``level`` and ``name``.

    Null text is treated as empty, which differs from whitespace-only text. Exactly one row per group is kept,
    even with duplicate rows; a null id is kept only if the group has no other id. A very long text is held fully
    in memory only while it is split into blocks. Empty input returns no rows, and other columns are ignored.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_blocks(batch, block_bytes) for batch in batches)

    parts_df = select_ids_and_bytes(documents, id_column, text_column).mapInArrow(
        split_batches, f"{_PART_SCHEMA}, key binary"
    )
    resolved_dfs, max_parts = [], 2
    while max_parts > 1:
        ranked_df, max_parts = _assign_global_ranks(parts_df)
        identity = struct(lit(len(resolved_dfs)).alias("level"), "name").alias(
            "identity"
        )
        resolved_dfs.append(
            ranked_df.where("n_places = 1").select(
                "doc_id", "digest", "n_rows", identity
            )
        )
        parts_df = _pair_adjacent_ranks(ranked_df.where("n_places > 1"))

    identities_df = materialize(
        reduce(DataFrame.union, resolved_dfs)
        .groupBy("doc_id", "digest", "identity")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    groups_df = identities_df.groupBy("identity").agg(
        F.min("doc_id").alias("first"), F.sum("n_rows").alias("size")
    )
    exploded_df = join_lookup(
        identities_df, groups_df.where("size > 1"), ["identity"], "left"
    ).select("*", explode(sequence(lit(1), "n_rows")).alias("copy"))
    keep_id = coalesce("first", "doc_id")
    return exploded_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id.eqNullSafe(col("doc_id")) & (col("copy") == 1)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "identity",
    )


def _blocks(batch: pa.RecordBatch, block_bytes: int) -> pa.RecordBatch:
    texts = [
        _SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))
        for text in batch["text"].to_pylist()
    ]
    block_offsets = [range(0, max(len(text), 1), block_bytes) for text in texts]
    block_counts = np.array([len(starts) for starts in block_offsets], np.int64)
    doc_indices = np.repeat(np.arange(len(texts)), block_counts)
    keys = [
        text[start : start + block_bytes]
        for text, starts in zip(texts, block_offsets)
        for start in starts
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "digest": pa.array(
                [hashlib.sha256(text).digest() for text in texts], pa.binary()
            ).take(doc_indices),
            "place": np.arange(len(doc_indices))
            - (np.cumsum(block_counts) - block_counts)[doc_indices],
            "n_places": block_counts[doc_indices],
            "n_rows": np.ones(len(doc_indices), np.int64),
            "key": pa.array(keys, pa.binary()),
        }
    )


def _pair_adjacent_ranks(ranked_df: DataFrame) -> DataFrame:
    """Combine each text's adjacent ranks into pair keys. An unpaired last rank gets a key distinct from any pair."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return ranked_df.groupBy(
        "doc_id",
        "digest",
        expr("place div 2").alias("place"),
        expr("(n_places + 1) div 2").alias("n_places"),
    ).agg(
        F.sum(when(col("place") == 0, col("n_rows"))).alias("n_rows"),
        concat_ws(" ", left.cast("string"), right.cast("string"))
        .cast("binary")
        .alias("key"),
    )


def _assign_global_ranks(parts_df: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``key`` with its global dense rank, ``name``. Also return the maximum ``n_places``.

    Range partitioning includes the document id to avoid skew: a hot key, such as one in a third of all rows,
    is spread over many partitions. Ranks are computed per partition, then offset using one row per partition.
    """
    sorted_df = parts_df.repartitionByRange(
        "key", "doc_id", "place"
    ).sortWithinPartitions("key")
    # Limit the sample size: Spark collects it on the driver to pick range boundaries, and blocks are large keys.
    samples_per_partition = min(
        max(_SAMPLED_KEYS // get_shuffle_partitions(parts_df.sparkSession), 3), 20
    )
    with session_settings(
        parts_df.sparkSession,
        {
            "spark.sql.execution.rangeExchange.sampleSizePerPartition": samples_per_partition
        },
    ):
        snapshot = create_snapshot(
            sorted_df.mapInArrow(_rank_within_partition, _RANKED_PART_SCHEMA),
            longest=F.max("n_places"),
        )
    window = Window.orderBy("slice")
    shares_boundary_key = (
        lag("last_key").over(window).eqNullSafe(col("first_key")).cast("long")
    )
    offsets_df = (
        snapshot.rows.where("place IS NULL")
        .select("slice", "rank", shares_boundary_key.alias("continued"))
        .select(
            "slice",
            (F.sum(col("rank") - col("continued")).over(window) - col("rank")).alias(
                "shift"
            ),
        )
    )
    ranked_df = (
        snapshot.rows.where("place IS NOT NULL")
        .join(broadcast(materialize(offsets_df)), "slice")
        .select(
            "doc_id",
            "digest",
            "place",
            "n_places",
            "n_rows",
            expr("rank + shift AS name"),
        )
    )
    return ranked_df, snapshot.figures["longest"] or 0


def _rank_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition's keys, starting from 1.

    A final summary row with a null ``place`` holds the partition's maximum rank and its first and last keys.
    """
    partition_id = TaskContext.get().partitionId()
    rank = 0
    first_key = None
    last_key = None
    for batch in batches:
        keys, n_rows = batch["key"], len(batch)
        is_new_key = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(
            np.append(keys[0].as_py() != last_key, is_new_key), dtype=np.int64
        )
        first_key = first_key if rank else keys[0].as_py()
        rank, last_key = int(ranks[-1]), keys[-1].as_py()
        rank_columns = {
            "slice": np.full(n_rows, partition_id, np.int32),
            "rank": ranks,
            "first_key": pa.nulls(n_rows, pa.binary()),
            "last_key": pa.nulls(n_rows, pa.binary()),
        }
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "key"
        }
        ranked_batch = pa.record_batch({**passthrough_columns, **rank_columns})
        yield ranked_batch
    if rank:
        summary = {
            "slice": partition_id,
            "rank": rank,
            "first_key": first_key,
            "last_key": last_key,
        }
        yield pa.RecordBatch.from_pylist([summary], ranked_batch.schema)

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import queries
from loadbay.llm.sharding import (
    SlotMap,
    rebalance_slots,
    plan_shards,
    compute_document_sizes,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

ROWS = [(i, generate_text(i % 2900, 5 + i % 2900 % 40)) for i in range(3000)]


def assert_shards_balanced(assignments, n_shards):
    """Assert that ``(size, shard, position)`` assignments give balanced shards with contiguous positions."""
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for size, shard, position in assignments:
        shard_sizes[shard] += size
        positions_by_shard[shard].append(position)
    assert sorted(shard_sizes) == list(range(n_shards))
    assert all(
        size == pytest.approx(shard_sizes.total() / n_shards, rel=0.02)
        for size in shard_sizes.values()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    assignments_df = queries.shard_documents(spark, small_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert_shards_balanced(
        collect_rows(assignments_df.select("size", "shard", "slot")), 8
    )


def test_assigns_edge_case_rows_and_colocates_duplicates(spark, tmp_path):
    rows = (
        ROWS
        + make_edge_case_rows(5000)
        + [ROWS[0], (None, "no id"), (6000, generate_text(1, 15_000))]
    )
    df = documents(spark, rows)
    slot_map = plan_shards(compute_document_sizes(df), 4)
    assignments_df = slot_map.place(compute_document_sizes(df))
    assert_same_rows(
        assignments_df.select("doc_id", "size"),
        [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows],
    )
    assert_shards_balanced(
        collect_rows(assignments_df.select("size", "shard", "position")), 4
    )
    assert (
        plan_shards(
            compute_document_sizes(documents(spark, rows[::-1], partitions=5)), 4
        )
        == slot_map
    )

    write_shards(df, slot_map, tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*df.columns, "virtual_slot", "shard"]
    assert_same_rows(
        written_df.select("doc_id", "shard"),
        collect_rows(assignments_df.select("doc_id", "shard")),
    )
    assert written_df.select("text", "shard").distinct().count() == len(
        {text for _, text in rows}
    )


def test_oversized_duplicate_group_is_split_across_shards(spark):
    sizes_df = compute_document_sizes(
        documents(
            spark, ROWS + [(10_000 + i, generate_text(-1, 30)) for i in range(1500)]
        )
    )
    slot_map = plan_shards(sizes_df, 8)
    assert len(slot_map.spread_groups) == 1
    assert_shards_balanced(
        collect_rows(slot_map.place(sizes_df).select("size", "shard", "position")), 8
    )


def test_rebalancing_moves_few_slots_and_retains_all_versions(spark, tmp_path):
    sizes_df = compute_document_sizes(documents(spark, ROWS))
    map_v1 = plan_shards(sizes_df, 8)
    assert map_v1.rebalanced(sizes_df).moves_since(map_v1) == []

    map_v2 = map_v1.rebalanced(sizes_df, 9)
    moves = map_v2.moves_since(map_v1)
    assert {target_shard for _, _, target_shard in moves} == {8}
    assert sum(map_v2.slot_bytes[slot] for slot, _, _ in moves) == pytest.approx(
        sum(map_v2.slot_bytes) / 9, rel=0.02
    )

    updated_sizes_df = compute_document_sizes(
        documents(
            spark, ROWS + [(5000 + i, generate_text(5000 + i, 400)) for i in range(12)]
        )
    )
    map_v3 = map_v2.rebalanced(updated_sizes_df)
    assert 0 < len(map_v3.moves_since(map_v2)) < 50
    assert_shards_balanced(
        collect_rows(
            map_v3.place(updated_sizes_df).select("size", "shard", "position")
        ),
        9,
    )
    assert {
        source_shard
        for _, source_shard, _ in map_v3.rebalanced(updated_sizes_df, 8).moves_since(
            map_v3
        )
    } == {8}

    for slot_map in (map_v1, map_v2, map_v3):
        slot_map.save(spark, tmp_path)
    assert (
        SlotMap.load(spark, tmp_path, version=1),
        SlotMap.load(spark, tmp_path),
    ) == (map_v1, map_v3)
    with pytest.raises(Exception, match="already exists"):
        map_v1.rebalanced(updated_sizes_df).save(spark, tmp_path)
    with pytest.raises(LookupError):
        SlotMap.load(spark, tmp_path, version=4)


@pytest.mark.parametrize("n_copies, n_spread", [(0, 0), (800, 1)])
def test_stored_shards_are_readable_with_newer_slot_map(
    spark, tmp_path, n_copies, n_spread
):
    df = documents(
        spark,
        ROWS
        + make_edge_case_rows(5000)
        + [(10_000 + i, generate_text(-1, 30)) for i in range(n_copies)],
    )
    sizes_df = compute_document_sizes(df)
    map_v1 = plan_shards(sizes_df, 2)
    map_v2 = map_v1.rebalanced(sizes_df, 8)
    assert (len(map_v1.spread_groups), len(map_v2.spread_groups)) == (0, n_spread)
    before, after = (
        set(collect_rows(slot_map.place(sizes_df).select("doc_id", "shard")))
        for slot_map in (map_v1, map_v2)
    )

    stored_shards = write_shards(df, map_v1, tmp_path / "shards")
    assert_same_rows(
        stored_shards.moving(map_v2).select("doc_id", "shard"), after - before
    )
    assert stored_shards.moving(map_v1).isEmpty()
    for shard_id, slot_map, assignments in [
        (1, None, before),
        (1, map_v2, after),
        (7, map_v2, after),
    ]:
        shard_df = stored_shards.shard(shard_id, slot_map).select("doc_id", "shard")
        assert_same_rows(
            shard_df,
            [assignment for assignment in assignments if assignment[1] == shard_id],
        )
    with pytest.raises(ValueError, match="no later version"):
        stored_shards.moving(plan_shards(sizes_df, 2, n_slots=64))


def test_removing_a_shard_reads_only_its_partition(spark, tmp_path):
    df = documents(spark, ROWS)
    sizes_df = compute_document_sizes(df)
    stored_shards = write_shards(df, plan_shards(sizes_df, 4), tmp_path / "shards")
    expected = collect_rows(stored_shards.shard(3).select("doc_id"))
    for path in tmp_path.glob("shards/shard=[012]/*.parquet"):
        path.write_bytes(b"made unreadable for the test")
    assert_same_rows(
        stored_shards.moving(stored_shards.written_by.rebalanced(sizes_df, 3)).select(
            "doc_id"
        ),
        expected,
    )


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    sizes_df = compute_document_sizes(documents(spark, []))
    slot_map = plan_shards(sizes_df, 8)
    assert (
        write_shards(documents(spark, []), slot_map, tmp_path / "shards")
        .shard(0)
        .isEmpty()
    )
    assert (
        set(Counter(slot_map.shards).values()) == {512}
        and slot_map.place(sizes_df).count() == 0
    )


@settings(max_examples=300, deadline=None)
@given(
    slots=st.lists(st.tuples(st.integers(-1, 6), st.integers(0, 50)), min_size=6),
    n_shards=st.integers(1, 6),
)
def test_shard_skew_is_bounded_by_largest_slot(slots, n_shards):
    assignments, slot_sizes = np.array(slots).T
    shard_sizes = np.bincount(
        rebalance_slots(assignments, slot_sizes, n_shards, 1e-9), slot_sizes, n_shards
    )
    assert len(shard_sizes) == n_shards and np.ptp(shard_sizes) <= slot_sizes.max()

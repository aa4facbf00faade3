from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from loadbay.llm import mixing
from loadbay.llm.mixing import plan_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_targets(sizes, weights, max_epochs=3):
    """Allocate the total size by weight, capping each source at max_epochs and redistributing the excess."""
    targets, remaining = {}, sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def rows():
    sources = ["big"] * 12 + ["Small", "mid", "mid", "mid", "é", None, None]
    base_rows = [
        (i, generate_text(i, 10 + i % 37), sources[i % len(sources)])
        for i in range(380)
    ]
    base_rows += [(doc_id, text, "odd") for doc_id, text in make_edge_case_rows()] + [
        (900, None, "empty")
    ]
    return base_rows + [
        (901, generate_text(1, 20_000), "big"),
        base_rows[1],
        base_rows[1],
        (None, "no id", "mid"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(documents(spark, rows), (5, 2, 1), block_words=32, min_slots=1)


def test_each_source_is_within_three_blocks_of_target(rows, mix):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )

    usage = mix.usage().collect()
    sampled_words = Counter()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in rows)
    for row in usage:
        sampled_words[row.source] += row.taken
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert row.taken <= 3 * row.size
    assert all(
        abs(targets[source] - sampled_words[source]) < 3 * mix.block_words
        for source in sizes
    )


def test_slots_and_word_counts_match_reference_schedule(mix):
    id_columns = ("doc_id", "text_hash", "copy")
    sort_keys = array(
        *(xxhash64(lit(0), lit(epoch).cast("long"), *id_columns) for epoch in range(3))
    )
    doc_rows = mix.documents.withColumn("keys", sort_keys).collect()
    quotas = {
        row.source: int(row.target)
        for row in sorted(doc_rows, key=lambda row: (row.source is None, row.source))
    }
    streams = {source: [] for source in quotas}
    for epoch in range(3):
        for row in sorted(doc_rows, key=lambda row: row["keys"][epoch]):
            streams[row.source] += [row.doc_id] * row.size

    cumulative_quotas = list(accumulate(quotas.values()))
    expected = Counter()
    for slot in range(-(-cumulative_quotas[-1] // 32)):
        source = list(quotas)[
            bisect_right(
                cumulative_quotas, slot * (5**0.5 - 1) / 2 % 1 * cumulative_quotas[-1]
            )
        ]
        block, streams[source] = streams[source][:32], streams[source][32:]
        expected.update((slot, doc_id) for doc_id in block)
    assert_same_rows(
        mix.pieces.groupBy("slot", "doc_id").sum("n_words"),
        [(*key, n) for key, n in expected.items()],
    )
    sampled_words = Counter(doc_id for _, doc_id in expected.elements())
    assert_same_rows(
        mix.usage().where("taken > 0").groupBy("doc_id").sum("taken"),
        sampled_words.items(),
    )


def test_empty_schedule_samples_no_words(spark, rows, monkeypatch):
    original_schedule = mixing._schedule
    monkeypatch.setattr(
        mixing, "_schedule", lambda *args: original_schedule(*args).where("slot < 0")
    )
    assert (
        plan_mix(documents(spark, rows), (5, 2, 1)).usage().where("taken > 0").count()
        == 0
    )


def test_blocks_are_full_and_prefixes_preserve_source_proportions(mix):
    blocks = collect_rows(
        mix.pieces.groupBy("slot", "source").sum("n_words").orderBy("slot")
    )
    assert len({slot for slot, _, _ in blocks}) == len(blocks)
    assert (
        max(Counter(source for _, source, n_words in blocks if n_words != 32).values())
        == 1
    )
    totals = Counter(source for _, source, _ in blocks)
    for end in range(50, len(blocks), 50):
        prefix_counts = Counter(source for _, source, _ in blocks[:end])
        assert all(
            abs(prefix_counts[source] - end * n / len(blocks)) < 4
            for source, n in totals.items()
        )


def test_plan_is_deterministic_regardless_of_partitioning(spark, rows, mix):
    repartitioned_mix = plan_mix(
        documents(spark, rows[::-1], partitions=5),
        (5, 2, 1),
        block_words=32,
        min_slots=1,
    )
    assert_same_rows(repartitioned_mix.pieces, collect_rows(mix.pieces))


def test_mixed_rows_are_complete_documents_repeated_as_planned(spark, rows, mix):
    df = documents(spark, rows)
    mixed_df = mix.rows(df)
    assert mixed_df.columns == df.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    scheduled_ids = collect_rows(
        mix.pieces.where("first_word = 0").orderBy("slot", "offset").select("doc_id")
    )
    assert collect_rows(mixed_df.select("doc_id", "text")) == [
        (doc_id, texts[doc_id]) for (doc_id,) in scheduled_ids
    ]


def test_named_weights_exclude_unlisted_sources(spark, rows):
    mix = plan_mix(documents(spark, rows), {"big": 3, None: 1}, share=0.1)
    sampled_words = dict(collect_rows(mix.pieces.groupBy("source").sum("n_words")))
    assert (
        set(sampled_words) == {"big", None}
        and abs(sampled_words[None] - sum(sampled_words.values()) / 4)
        < 3 * mix.block_words
        == 3
    )


@pytest.mark.parametrize("few", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_zero_usage(spark, few):
    usage_df = plan_mix(documents(spark, few), (5, 2, 1)).usage()
    assert_same_rows(
        usage_df.select("doc_id", "size", "target", "taken"),
        [(row[0], 0, 0.0, 0) for row in few],
    )

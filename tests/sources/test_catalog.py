"""Tests for catalog table schemas and for table state after a failure at any step."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadbay.definitions import PURCHASES_SCHEMA, TableSchema, Field
from loadbay.sources import catalog, metastore
from loadbay.sources.folders import HadoopFiles
from loadbay.sources.table_versions import (
    remove_old_versions,
    restore_version,
    get_backup_table_name,
    stored_versions,
)
from tests.building import (
    append_failing_task,
    create_df,
    make_purchase,
    crash_at_each_statement,
)
from tests.comparing import assert_same_rows, collect_rows

OLD = [make_purchase(), make_purchase()]
NEW = [make_purchase(detail="new")]


@pytest.fixture
def filled(spark, table):
    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    catalog.append_rows(create_df(spark, PURCHASES_SCHEMA.schema, OLD), table)
    return table


@pytest.fixture
def new_rows(spark):
    return create_df(spark, PURCHASES_SCHEMA.schema, NEW)


def test_only_omitted_columns_get_defaults(spark, table):
    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    catalog.append_rows(
        create_df(spark, "country string, customer_id string", [("UK", None)]), table
    )
    assert_same_rows(
        catalog.read_table(spark, table), [("1", "", "", 0, None, 1, None, "UK")]
    )


def test_clear_and_replace_preserve_schema(spark, filled, new_rows):
    catalog.replace_rows(new_rows, filled)
    catalog.clear_table(spark, filled)
    assert catalog.read_table(spark, filled).isEmpty()
    assert catalog.get_table_definition(spark, filled) == PURCHASES_SCHEMA


def test_drop_table_deletes_data_files(spark, filled, new_rows):
    files = catalog.read_table(spark, filled).inputFiles()
    catalog.replace_rows(new_rows, filled)
    files += catalog.read_table(spark, filled).inputFiles()
    catalog.drop_table(spark, filled)
    assert files and not any(Path(urlparse(file).path).exists() for file in files)


@pytest.mark.parametrize("write", [catalog.append_rows, catalog.replace_rows])
def test_failed_write_leaves_table_unchanged(spark, filled, new_rows, write):
    with pytest.raises(Exception, match="is not true"):
        write(append_failing_task(new_rows), filled)
    assert_same_rows(catalog.read_table(spark, filled), OLD)


def test_replace_is_atomic_on_crash_at_any_step(spark, table, new_rows):
    snapshots = []
    for step, crash in crash_at_each_statement(spark):
        table_name = f"{table}_{step}"
        catalog.create_table(spark, table_name, PURCHASES_SCHEMA)
        catalog.append_rows(create_df(spark, PURCHASES_SCHEMA.schema, OLD), table_name)
        with crash:
            catalog.replace_rows(new_rows, table_name)
        snapshots.append(collect_rows(spark.sql(f"SELECT * FROM {table_name}")))
        remove_old_versions(spark, table_name)
        assert_same_rows(catalog.read_table(spark, table_name), snapshots[-1])
        catalog.replace_rows(new_rows.limit(0), table_name)
        restore_version(spark, table_name)
        assert_same_rows(catalog.read_table(spark, table_name), snapshots[-1])
    assert snapshots == [OLD] * (len(snapshots) - 1) + [NEW]


def test_old_versions_stay_readable_and_restorable_until_cleanup(
    spark, filled, new_rows
):
    snapshot_df = spark.table(filled)
    catalog.replace_rows(new_rows, filled)
    catalog.replace_rows(new_rows.union(new_rows), filled)
    assert_same_rows(snapshot_df, OLD)
    folders = {
        version.number: Path(urlparse(version.location).path)
        for version in stored_versions(spark, filled)
    }

    new_session = spark.newSession()
    for version_number, rows in ((None, NEW), (None, OLD), (3, NEW * 2), (1, OLD)):
        restore_version(new_session, filled, version_number)
        assert_same_rows(new_session.table(filled), rows)
    with pytest.raises(LookupError):
        restore_version(new_session, filled)

    for keep, remaining_versions in ((1, {1, 3}), (0, {1})):
        assert remove_old_versions(new_session, filled, keep) == 1
        assert {
            version_number
            for version_number, folder in folders.items()
            if folder.exists()
        } == remaining_versions
    assert_same_rows(catalog.read_table(spark, filled), OLD)
    assert catalog.get_table_definition(spark, filled) == PURCHASES_SCHEMA


def test_new_version_inherits_length_limits_and_defaults(spark, filled):
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        catalog.replace_rows(create_df(spark, "country string", [("x" * 31,)]), filled)
    catalog.replace_rows(create_df(spark, "country string", [("UK",)]), filled)
    assert_same_rows(spark.table(filled), [("1", "", "", 0, None, 1, "1", "UK")])
    assert len(stored_versions(spark, filled)) == 2


def test_table_can_be_replaced_from_itself_repeatedly(spark, filled):
    for _ in range(3):
        doubled_df = catalog.read_table(spark, filled).withColumn(
            "quantity", col("quantity") * 2
        )
        catalog.replace_rows(doubled_df, filled)
    assert_same_rows(
        catalog.read_table(spark, filled), [make_purchase(quantity=16)] * 2
    )


def test_replace_can_change_schema(spark, table, new_rows):
    catalog.save_table(create_df(spark, "something_else string", [("first",)]), table)
    catalog.save_table(create_df(spark, "something_else string", [("second",)]), table)
    restore_version(spark, table)
    catalog.replace_rows(new_rows, table, PURCHASES_SCHEMA)
    assert catalog.get_table_definition(spark, table) == PURCHASES_SCHEMA
    assert_same_rows(catalog.read_table(spark, table), NEW)


def test_schema_change_can_be_rolled_back_and_reapplied(spark, filled, new_rows):
    new_schema = TableSchema.of_text("something_else")
    catalog.replace_rows(new_rows, filled)
    for text in ("first", "second"):
        catalog.replace_rows(
            create_df(spark, new_schema.schema, [(text,)]), filled, new_schema
        )
    for expected_schema, rows in (
        (new_schema, [("first",)]),
        (PURCHASES_SCHEMA, NEW),
        (new_schema, [("first",)]),
        (PURCHASES_SCHEMA, NEW),
    ):
        restored = restore_version(spark, filled)
        assert (
            restored in stored_versions(spark, filled)
            and catalog.get_table_definition(spark, filled) == expected_schema
        )
        assert_same_rows(spark.table(filled), rows)
    assert remove_old_versions(spark, filled) == 1
    assert_same_rows(catalog.read_table(spark, filled), NEW)
    catalog.drop_table(spark, filled)
    assert spark.catalog.listTables(filled.partition(".")[0]) == []


def test_rebuild_is_atomic_on_crash_at_any_step(spark, table, new_rows):
    old_df = create_df(spark, "something_else string", [("old",)])
    snapshots = []
    for step, crash in crash_at_each_statement(spark):
        table_name = f"{table}_{step}"
        catalog.save_table(old_df, table_name)
        with crash:
            catalog.replace_rows(new_rows, table_name, PURCHASES_SCHEMA)
        assert catalog.table_exists(spark, table_name)
        remove_old_versions(spark, table_name)
        snapshots.append(collect_rows(catalog.read_table(spark, table_name)))
    commit_step = snapshots.index(NEW)
    assert commit_step > 0 and snapshots == [[("old",)]] * commit_step + [NEW] * (
        len(snapshots) - commit_step
    )


@pytest.mark.parametrize("n_swaps", [1, 2])
def test_failed_replace_leaves_recreated_table_unchanged(
    spark, filled, new_rows, n_swaps
):
    for _ in range(n_swaps):
        catalog.replace_rows(new_rows, filled)
    spark.sql(f"DROP TABLE {filled}")
    catalog.create_table(spark, filled, PURCHASES_SCHEMA)
    assert catalog.read_table(spark, filled).isEmpty()
    for _ in range(2):
        catalog.replace_rows(create_df(spark, PURCHASES_SCHEMA.schema, OLD), filled)
        with pytest.raises(Exception, match="is not true"):
            catalog.replace_rows(append_failing_task(new_rows), filled)
        assert_same_rows(catalog.read_table(spark, filled), OLD)
    catalog.drop_table(spark, filled)
    assert spark.catalog.listTables(filled.partition(".")[0]) == []


def test_table_is_readable_after_crash_between_rebuild_renames(spark, filled):
    metastore.rename(spark, filled, get_backup_table_name(filled))
    assert_same_rows(catalog.read_table(spark, filled), OLD)


def test_append_once_is_idempotent_across_table_rewrites(spark, filled, new_rows):
    for _ in range(2):
        assert catalog.append_once(new_rows, filled, "it's monday") == 1
        catalog.replace_rows(catalog.read_table(spark, filled), filled)
    catalog.append_once(new_rows, filled, "tuesday")
    assert_same_rows(catalog.read_table(spark, filled), OLD + NEW * 2)


def test_cleared_or_recreated_table_accepts_same_load_id(spark, table, new_rows):
    for reset_table in (
        catalog.clear_table,
        lambda *_: spark.sql(f"DROP TABLE {table}"),
        catalog.drop_table,
    ):
        catalog.create_table(spark, table, PURCHASES_SCHEMA)
        catalog.append_once(new_rows, table, "monday")
        assert_same_rows(catalog.read_table(spark, table), NEW)
        reset_table(spark, table)


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_append_once_is_atomic_on_crash(
    spark, monkeypatch, filled, new_rows, moves_done
):
    moves = iter([HadoopFiles.move] * moves_done)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(HadoopFiles, "move", lambda *args: next(moves)(*args))
        catalog.append_once(new_rows, filled, "monday")
    assert_same_rows(
        catalog.read_table(spark, filled), OLD + NEW if moves_done else OLD
    )
    catalog.append_once(new_rows, filled, "monday")
    assert_same_rows(catalog.read_table(spark, filled), OLD + NEW)


def test_replace_rejects_external_table(spark, table, tmp_path):
    spark.sql(f"CREATE TABLE {table} (id bigint) USING parquet LOCATION '{tmp_path}'")
    with pytest.raises(ValueError, match="managed"):
        catalog.replace_rows(spark.range(1), table)


def test_overwrites_exactly_the_partitions_in_date_range(spark, table):
    def make_daily_df(label, *days):
        return spark.createDataFrame(
            [(label, date(2023, 1, day)) for day in days], "label string, day date"
        )

    catalog.create_table(
        spark, table, TableSchema.of_text("label"), Field("day", "date")
    )
    catalog.overwrite_date_partitions(
        make_daily_df("old", 1, 2, 3, 4),
        table,
        "day",
        date(2023, 1, 1),
        date(2023, 1, 4),
    )
    catalog.overwrite_date_partitions(
        make_daily_df("new", 2), table, "day", date(2023, 1, 2), date(2023, 1, 3)
    )
    actual_df = catalog.read_table(spark, table).select("label", F.day("day"))
    assert_same_rows(actual_df, [("old", 1), ("new", 2), ("old", 4)])


def test_versioning_handles_special_characters_in_path(spark, tmp_path, new_rows):
    catalog.create_schema(spark, "unusual", tmp_path / "a b%20é")
    table = "unusual.Purchases"
    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    catalog.append_once(create_df(spark, PURCHASES_SCHEMA.schema, OLD), table, "first")
    catalog.replace_rows(new_rows, table)
    assert_same_rows(spark.table(table), NEW)
    restore_version(spark, table)
    assert remove_old_versions(spark, table) == 1
    assert_same_rows(spark.table(table), OLD)

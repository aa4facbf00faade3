"""Streaming ingestion from a raw zone whose files are overwritten in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from loadbay.definitions import (
    ARRIVED_AT,
    FILE_ID,
    PURCHASES_SCHEMA,
    TableSchema,
    Field,
)
from loadbay.operators.conform import validate_records, get_valid_rows
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import (
    materialize,
    create_snapshot,
    materialize_parquet,
)
from loadbay.operators.verdicts import judge_files
from loadbay.plans.raw_files import bind_fields_by_position
from loadbay.runtime import Location
from loadbay.sources import catalog
from loadbay.sources.keyed_tables import create_keyed_table, replace_matching
from loadbay.streaming.arrivals import Run, start

_OBJECT_NAME = Field("object_name")
_VERSIONS_DEFINITION = TableSchema.of(_OBJECT_NAME, ARRIVED_AT, FILE_ID)


def sync_latest_versions(
    files_df: DataFrame,
    table: str,
    run: Run,
    table_schema: TableSchema = PURCHASES_SCHEMA,
    report_dir: Location | None = None,
) -> StreamingQuery:
    """Sync ``table`` with the latest valid version of each file, ordered by ``arrived_at`` and then ``file_id``.

    ``files_df`` is a stream of whole CSV files. A version with a malformed or invalid record is rejected and
    reported, leaving the file's existing rows unchanged; an empty version deletes them. ``<table>__versions`` tracks
    the loaded version of each object name, so out-of-order arrivals never overwrite newer data.
    """
    versions_table = f"{table}__versions"
    create_keyed_table(
        files_df.sparkSession,
        table,
        TableSchema.of(_OBJECT_NAME, FILE_ID, *table_schema.fields),
        [_OBJECT_NAME.name],
    )
    create_keyed_table(
        files_df.sparkSession, versions_table, _VERSIONS_DEFINITION, [_OBJECT_NAME.name]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = validate_records(
            bind_fields_by_position(
                batch_df, table_schema.names, *_VERSIONS_DEFINITION.names[:2]
            ),
            table_schema,
        )
        validated_df = materialize_parquet(
            validated_df.select(
                *_VERSIONS_DEFINITION.names, "record_no", "typed", "fits", "fault"
            ),
            "checked_records",
        )
        validation_results = judge_files(
            validated_df, "follow_latest_versions", report_dir
        )
        valid_versions_df = materialize(
            validation_results.accepted(
                validated_df.select(*_VERSIONS_DEFINITION.names).distinct()
            )
        )
        existing_versions_df = join_lookup(
            catalog.read_table(batch_df.sparkSession, versions_table),
            valid_versions_df,
            [_OBJECT_NAME.name],
            "semi",
        )
        # Break ties in favor of the incoming version, so replaying a partially written batch completes it.
        latest_version = F.max(struct("arrived_at", "file_id", "is_new")).alias(
            "latest"
        )
        versions_to_load = create_snapshot(
            valid_versions_df.withColumn("is_new", lit(True))
            .unionByName(existing_versions_df.withColumn("is_new", lit(False)))
            .groupBy(_OBJECT_NAME.name)
            .agg(latest_version)
            .where("latest.is_new")
            .select(_OBJECT_NAME.name, "latest.arrived_at", "latest.file_id")
        )
        replace_matching(
            versions_to_load.rows, versions_table, [_OBJECT_NAME.name], versions_to_load
        )
        records_df = join_lookup(
            validated_df.where("record_no IS NOT NULL"),
            versions_to_load,
            ["file_id"],
            "semi",
        )
        replace_matching(
            get_valid_rows(records_df, _OBJECT_NAME.name, "file_id"),
            table,
            [_OBJECT_NAME.name],
            versions_to_load,
        )

    return start(files_df, files_df.writeStream.foreachBatch(process_batch), run)

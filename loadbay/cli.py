"""Command-line interface: ``python -m loadbay <job> ...``.

Each job's arguments and help text are generated from its function signature and docstring, which
keeps the CLI in sync with the library.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from loadbay import commands
from loadbay.plans import (
    charts,
    daily,
    exports,
    loading,
    loans,
    purchase_upkeep,
    purchases,
    reviews,
    splitting,
)
from loadbay.runtime import start_session
from loadbay.sources import folders, keyed_tables, table_versions

JOBS = (
    commands.land_urls,
    splitting.split_csv_files,
    reviews.classify_reviews,
    reviews.classify_reviews_typed,
    commands.upsert_review_flags,
    purchases.clean_purchases,
    commands.clean_by_header,
    purchases.load_known_customers,
    purchases.import_purchases,
    purchases.refresh_purchases,
    purchases.export_purchases,
    loading.restore_from_export,
    purchases.reconcile_clean_load_export,
    commands.load_or_quarantine,
    commands.reload_quarantine,
    commands.ingest_on_arrival,
    commands.follow_latest_versions,
    commands.merge_invoice_corrections,
    commands.load_sales_warehouse,
    commands.backfill_imports,
    charts.refresh_charts,
    commands.replace_chart_months,
    loans.extract_loans,
    commands.refresh_from_snapshot,
    commands.refresh_or_quarantine,
    loading.load_inferred_table,
    purchase_upkeep.deduplicate_table,
    commands.list_versions,
    table_versions.restore_version,
    commands.remove_old_versions,
    commands.copy_to_keyed_table,
    keyed_tables.compact_table,
    exports.export_query,
    folders.restore_output,
    commands.publish_table,
    daily.run_daily_staging,
    commands.report,
)

_PARSERS = {
    "datetime": datetime.fromisoformat,
    "date": date.fromisoformat,
    "int": int,
    "float": float,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="loadbay",
        description="Turn delivered files into typed tables, and report on them.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result. Any failure exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    _print_result(job(start_session(f"loadbay {job.__name__}"), **options))


def _add_command(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.partition("\n")[0],
        description=description,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    command.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type = _PARSERS.get(parameter.annotation.removesuffix(" | None"), str)
        flag = f"--{parameter.name.replace('_', '-')}"
        if job is commands.report and parameter.name == "name":
            help_lines = (
                f"{name}: {inspect.getdoc(query)}"
                for name, query in commands.REPORTS.items()
            )
            command.add_argument(
                "name",
                choices=commands.REPORTS,
                metavar="name",
                help="\n".join(help_lines),
            )
        elif parameter.default is parameter.empty:
            command.add_argument(parameter.name, type=arg_type)
        elif parameter.default is False:
            command.add_argument(flag, action="store_true")
        else:
            command.add_argument(flag, type=arg_type, default=parameter.default)


def _print_result(result: object, label: str = "") -> None:
    if is_dataclass(result):
        for field in fields(result):
            _print_result(
                getattr(result, field.name), f"{label}.{field.name}".lstrip(".")
            )
    elif isinstance(result, DataFrame):
        print(label)
        result.show(truncate=100)
    elif result is not None:
        print(f"{label or 'rows'}: {result}")

"""Command-line interface. Each command runs a job or query function and exposes its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import Period, as_utc
from tallymill.jobs import (
    aggregates,
    billing,
    closing,
    imports,
    ingest,
    invoices,
    migration,
    summaries,
    upkeep,
)
from tallymill.operators.lateness import LatenessPolicy
from tallymill.plans.registry import discover_queries
from tallymill.session import build_session
from tallymill.sources.feeds import Feed
from tallymill.sources.json_lines import JsonLines
from tallymill.sources.tables import BillingTables
from tallymill.streaming import (
    activity,
    daily_invoices,
    ingestion,
    live_spend,
    live_usage,
    log_reader,
    metering,
    tier_alerts,
)

COMMANDS: dict[str, Callable[..., Any]] = {
    "bill": billing.bill_submissions,
    "ingest": ingestion.start_ingestion,
    "meter": metering.start_metering,
    "invoice": invoices.write_invoices,
    "meter-and-invoice": daily_invoices.start_daily_invoices,
    "close-books": closing.close_books,
    "validate": ingest.validate_submissions,
    "ingest-backlog": ingest.ingest_backlog,
    "deliver-log": log_reader.start_log_reader,
    "append-audit-log": ingest.append_to_audit_log,
    "publish-audit-log": ingest.publish_audit_log,
    "upsert-totals": aggregates.upsert_window_updates,
    "backfill": aggregates.backfill,
    "copy-tables": migration.copy_tables,
    "import-accounts": imports.import_accounts,
    "close-period": invoices.close_period,
    "finalize": invoices.finalize_period,
    "export-ledger": invoices.export_ledger,
    "export-documents": invoices.export_documents,
    "fold-totals": upkeep.fold_totals,
    "list-obsolete": upkeep.list_obsolete,
    "sketch-resources": summaries.store_resource_sketches,
    "sketch-ids": summaries.store_id_filter,
    "live-usage": live_usage.start_live_usage,
    "fire-windows": live_usage.start_window_firing,
    "live-spend": live_spend.start_live_spend,
    "tier-alerts": tier_alerts.start_tier_alerts,
    "rate-spikes": activity.start_rate_spikes,
    "sessions": activity.start_resource_sessions,
    "silences": activity.start_silence_alerts,
}


def moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def period(text: str) -> Period:
    if "/" in text:
        return Period(*map(moment, text.split("/", 1)))
    start = moment(f"{text}-01")
    return Period.month(start.year, start.month)


def policy(text: str) -> LatenessPolicy:
    max_out_of_orderness, allowed_lateness = text.split(",")
    return LatenessPolicy(seconds(max_out_of_orderness), seconds(allowed_lateness))


def feed(text: str) -> Feed | str:
    location, _, files_per_batch = text.partition("?files_per_batch=")
    max_files = int(files_per_batch) if files_per_batch else None
    if location.startswith("lines:"):
        return JsonLines(location.removeprefix("lines:"), max_files)
    return Feed(location, max_files) if max_files else location


# argparse options for each parameter type. Unlisted types are parsed as strings.
_ARGPARSE_OPTIONS_BY_TYPE: dict[type, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    datetime: {"type": moment, "metavar": "ISO_TIME"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    Period: {"type": period, "metavar": "YYYY-MM|START/END"},
    LatenessPolicy: {"type": policy, "metavar": "DISORDER_SECONDS,LATENESS_SECONDS"},
    Feed: {"type": feed, "metavar": "[lines:]LOCATION[?files_per_batch=N]"},
    BillingTables: {"type": BillingTables.at, "metavar": "DATA_DIR|JDBC_URL"},
    closing.Books: {"type": closing.Books.at, "metavar": "DATA_DIR|JDBC_URL"},
    billing.Workspace: {"type": billing.Workspace.under, "metavar": "FOLDER"},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_hints = [parameter.annotation, *get_args(parameter.annotation)]
    options = next(
        (
            dict(_ARGPARSE_OPTIONS_BY_TYPE[hint])
            for hint in type_hints
            if hint in _ARGPARSE_OPTIONS_BY_TYPE
        ),
        {},
    )
    default = parameter.default
    if Sequence in map(get_origin, type_hints):
        # For sequence parameters, a tuple default also defines the allowed choices.
        options.update(
            nargs="+", choices=default if isinstance(default, tuple) else None
        )
    if default not in (parameter.empty, None, False):
        options["help"] = (
            f"default: {default.total_seconds() if timedelta in type_hints else default}"
        )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=default is parameter.empty,
        default=argparse.SUPPRESS,
        **options,
    )


def _add_command(
    subparsers: Any, name: str, function: Callable[..., Any]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.split("\n")[0].replace("%", "%%")
    command_parser = subparsers.add_parser(name, help=summary, description=description)
    command_parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_option(command_parser, parameter)
    return command_parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill",
        description="Usage metering, pricing and invoicing on Apache Spark. A streaming command "
        "takes what has arrived and stops, or with --interval keeps running.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_command(subparsers, name, job)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in discover_queries().items():
        _add_command(query_subparsers, name, function).add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write all rows as Parquet instead of showing a few",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    save_to = arguments.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallymill {function.__name__}"
    )
    result = function(spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif save_to:
        result.write.parquet(save_to)
    elif function not in COMMANDS.values():
        result.show(truncate=60)

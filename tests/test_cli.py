"""Tests for the CLI, run in-process with the test SparkSession."""

from datetime import timedelta

import pytest

from tallymill.cli import COMMANDS, build_parser, main
from tallymill.functions.times import Period, utc
from tallymill.jobs.invoices import documents_table
from tallymill.operators.lateness import LatenessPolicy
from tallymill.plans.registry import discover_queries
from tallymill.schemas import SUBMISSIONS
from tallymill.sources.feeds import Feed
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    fetch_sql_rows,
    run_reference_query,
)


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in [
        *COMMANDS,
        "query",
        *[f"query {name}" for name in discover_queries()],
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command.split(), "--help"])
        assert (
            exc_info.value.code == 0
            and f"tallymill {command}" in capsys.readouterr().out
        )


def test_options_are_parsed_into_typed_arguments():
    parse = build_parser().parse_args
    backfill_argv = "backfill --audit-log a --aggregates b --period".split()
    assert parse([*backfill_argv, "2023-12"]).period == Period.month(2023, 12)
    assert parse(
        [*backfill_argv, "2024-01-01/2024-01-02T02:00+02:00"]
    ).period.end == utc(2024, 1, 2)
    live_args = parse(
        "live-usage --events a --aggregates b --checkpoint c --policy 5,60".split()
    )
    assert live_args.policy == LatenessPolicy(
        timedelta(seconds=5), timedelta(minutes=1)
    )
    rate_limited_args = parse(
        "sessions --events a?files_per_batch=9 --sessions b --checkpoint c".split()
    )
    assert (live_args.events, rate_limited_args.events) == ("a", Feed("a", 9))
    invoice_args = parse("invoice --tables a --output b --tenant-ids acme t2".split())
    assert invoice_args.tenant_ids == ["acme", "t2"]
    with pytest.raises(SystemExit):
        parse([*backfill_argv, "December"])


def test_invoice_command(spark, awkward_dir, tmp_path):
    main(
        [
            "invoice",
            f"--tables={awkward_dir}",
            f"--output={tmp_path}",
            "--as-of=2024-01-20T12:00",
        ]
    )
    documents_df = documents_table(spark, str(tmp_path)).read()
    assert_results_equal(
        documents_df, run_reference_query(awkward_dir, "run_invoicing")
    )


def test_query_command(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "usage_by_day", "--data-dir", awkward_dir, "--save-to", output])
    assert_results_equal(
        spark.read.parquet(output), run_reference_query(awkward_dir, "usage_by_day")
    )


def test_query_command_accepts_query_specific_options(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    query_argv = "query tenant_event_history --tenant-id a --period 2024-01".split()
    main([*query_argv, "--data-dir", awkward_dir, "--save-to", output])
    reference_sql = (
        "SELECT id FROM usage_events WHERE tenant_id = 'a' AND year(occurred_at) = 2024"
    )
    expected = fetch_sql_rows(awkward_dir, reference_sql)
    assert (
        expected and collect_sorted_rows(spark.read.parquet(output), "id") == expected
    )

"""Tests for batch job idempotency and quarantining of invalid records."""

import json
import math
import threading
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallymill.functions.times import DAY, Period, utc
from tallymill.jobs import aggregates, closing, imports, invoices, migration
from tallymill.jobs.migration import copy_tables
from tallymill.operators.stored_invoices import lines_cents, with_parsed_lines
from tallymill.plans.data_folder import DataFolder
from tallymill.sources import folder_table, layouts
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import BillingTables
from tests.support import (
    assert_invoices_finalized,
    assert_results_equal,
    at,
    capture_return_values,
    collect_sorted_rows,
    run_reference_query,
    write_tables,
)

DECEMBER = Period.month(2023, 12)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


def test_upsert_is_idempotent(spark, data, work):
    table = data.copy(layouts.AGGREGATES, work)
    for _ in range(2):
        aggregates.upsert_window_updates(
            spark,
            data.path("window_updates"),
            table.location,
            f"{work}/bad",
            now=utc(2024, 1, 25),
        )
    assert_results_equal(
        table.read(), run_reference_query(data.location, "upsert_aggregates")
    )
    null_key_df = data.read("window_updates").where(
        "tenant_id IS NULL OR event_type IS NULL"
    )
    quarantined_df = spark.read.parquet(f"{work}/bad")
    assert collect_sorted_rows(quarantined_df, "seq") == collect_sorted_rows(
        null_key_df.select("seq").distinct()
    )


def test_backfill_is_idempotent(spark, data, work):
    table = data.copy(layouts.AGGREGATES, work)
    period = Period(utc(2024, 1, 15), utc(2024, 1, 20))
    for _ in range(2):
        aggregates.backfill(
            spark,
            data.path("usage_events"),
            table.location,
            period,
            now=utc(2024, 1, 22, 12),
        )
    assert_results_equal(
        table.read(), run_reference_query(data.location, "backfill_aggregates")
    )


def test_import_is_idempotent_for_accepted_and_rejected_rows(spark, data, work):
    tenants = data.copy(layouts.TENANTS, work)
    plans = data.copy(layouts.PLANS, work)
    import_paths = data.path("tenant_imports"), data.path("plan_imports")
    for _ in range(2):
        imports.import_accounts(
            spark, *import_paths, tenants.location, plans.location, f"{work}/bad"
        )
    expected_tenants = run_reference_query(data.location, "import_tenants_and_plans")
    assert tenants.read().count() == expected_tenants.num_rows
    expected_plans = run_reference_query(data.location, "plans_after_import")
    assert_results_equal(plans.read(), expected_plans.drop("is_imported"))
    rejected_dfs = [
        spark.read.parquet(f"{work}/bad/{entity}s").select(
            lit(f"{entity}_imports").alias("table_name"), "seq", "reason"
        )
        for entity in ("tenant", "plan")
    ]
    assert_results_equal(
        rejected_dfs[0].union(rejected_dfs[1]),
        run_reference_query(data.location, "check_billing_tables"),
    )


def test_close_period_rerun_does_not_duplicate_drafts(spark, data, work):
    invoice_table = data.copy(layouts.INVOICES, work)
    billing_tables = BillingTables.at(data.location)
    for day in (22, 23):
        invoices.close_period(
            spark,
            billing_tables,
            invoice_table.location,
            f"{work}/failures",
            DECEMBER,
            now=utc(2024, 1, day),
        )
    expected = run_reference_query(data.location, "store_invoices").drop("line_count")
    drafts_df = invoice_table.read().where("run_id IS NOT NULL")
    assert_results_equal(drafts_df.select(*expected.column_names), expected)
    assert collect_sorted_rows(
        with_parsed_lines(drafts_df), lines_cents()
    ) == collect_sorted_rows(drafts_df, "total_cents")
    preexisting_df = invoice_table.read().where("run_id IS NULL").drop("run_id")
    assert_results_equal(preexisting_df, data.read("invoices").toArrow())
    unpriced_df = data.priced(DECEMBER).where("reason IS NOT NULL")
    assert spark.read.parquet(f"{work}/failures").count() == unpriced_df.count() > 0


def test_finalize_period_is_idempotent(spark, data, work):
    table = data.copy(layouts.INVOICES, work)
    for _ in range(2):
        invoices.finalize_period(spark, table.location, utc(2023, 12))
    expected = run_reference_query(data.location, "finalize_invoices").select(
        ["id", "status"]
    )
    assert_results_equal(table.read().select("id", "status"), expected)


def test_close_books_rerun_recovers_from_partial_failure(
    spark, data, work, monkeypatch
):
    def close_and_collect_invoices():
        input_paths = [
            data.path(name) for name in ("tenant_imports", "plan_imports", "event_log")
        ]
        months = Period(DECEMBER.start, utc(2024, 2))
        closing.close_books(
            spark, months, *input_paths, books, f"{work}/bad", now=utc(2024, 2, 1, 12)
        )
        return collect_sorted_rows(
            FolderTable(spark, books.invoices, layouts.INVOICES).read()
        )

    copy_tables(spark, data.location, work)
    books = closing.Books.at(work)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(closing, "finalize_period", None)
        close_and_collect_invoices()
    assert close_and_collect_invoices() == close_and_collect_invoices()
    assert_invoices_finalized(
        FolderTable(spark, books.invoices, layouts.INVOICES).read(), data.location
    )
    for name in (
        "imports/tenants",
        "imports/plans",
        "records",
        "events",
        "pricing_failures",
    ):
        assert spark.read.parquet(f"{work}/bad/{name}").count() > 0


def test_backfill_does_not_rematerialize_aggregates(spark, tmp_path, work, monkeypatch):
    day = DECEMBER.start
    data_dir = write_tables(
        tmp_path / "data",
        usage_events=[(1, "t", "e", "api", 2.0, None, day, day)],
        usage_aggregates=[("t", "api", "1 day", day, day + DAY, 3.0, 1, day)],
    )
    table = DataFolder(spark, data_dir).copy(layouts.AGGREGATES, work)
    materialized_dfs = capture_return_values(monkeypatch, folder_table, "materialize")
    aggregates.backfill(
        spark, f"{data_dir}/usage_events.parquet", table.location, DECEMBER
    )
    assert collect_sorted_rows(table.read(), "total_quantity") == [(2.0,)] * 3
    assert not materialized_dfs


def test_exported_tables_are_copied_concurrently(spark, data, work, monkeypatch):
    barrier = threading.Barrier(len(layouts.STORED_LAYOUTS), timeout=30)
    monkeypatch.setattr(migration, "copy_table", lambda *_: barrier.wait())
    copy_results = capture_return_values(monkeypatch, migration, "copy_table")
    copy_tables(spark, data.location, work)
    assert len(copy_results) == len(layouts.STORED_LAYOUTS)


def test_malformed_line_item_quarantines_entire_invoice(spark, tmp_path, work):
    line_item = {
        "description": "api",
        "quantity": 1,
        "unit_price_cents": 2,
        "total_cents": 2,
    }
    items_per_invoice = [[line_item], [line_item, {**line_item, "total_cents": "2"}]]
    start, end = DECEMBER.start, DECEMBER.end
    rows = [
        (i, "t", start, end, 2, json.dumps(items), "finalized", end)
        for i, items in enumerate(items_per_invoice)
    ]
    source_path = f"{write_tables(tmp_path / 'data', invoices=rows)}/invoices.parquet"
    invoices.export_ledger(spark, source_path, f"{work}/ledger", f"{work}/bad")
    assert collect_sorted_rows(spark.read.parquet(f"{work}/ledger"), "invoice_id") == [
        (0,)
    ]
    assert (
        collect_sorted_rows(
            FolderTable(spark, f"{work}/bad", layouts.MALFORMED_INVOICES).read()
        )
        == rows[1:]
    )


def test_pricing_failures_are_written_alongside_invoices(spark, tmp_path, work):
    day = utc(2024, 1)
    configs = {"a": '{"type": "flat"}', "b": '{"type": 5}'}
    data_dir = write_tables(
        tmp_path / "data",
        usage_aggregates=[
            ("t", event_type, "1 day", day, day + DAY, 3.0, 1, day)
            for event_type in configs
        ],
        tenants=[("t", "name", 1, day)],
        pricing_plans=[
            ("t", event_type, config, day) for event_type, config in configs.items()
        ],
    )
    invoices.write_invoices(
        spark, BillingTables.at(data_dir), f"{work}/to-date", as_of=day + DAY
    )
    invoices.write_monthly_invoices(
        spark, BillingTables.at(data_dir), f"{work}/monthly"
    )
    expected = [
        ("t", "a", day, day, 3.0, "unknown_type"),
        ("t", "b", day, day, 3.0, "bad_config"),
    ]
    for name in ("to-date", "monthly"):
        assert (
            collect_sorted_rows(invoices.failures_table(spark, f"{work}/{name}").read())
            == expected
        )


def test_ledger_export_overwrites_only_exported_months(spark, tmp_path):
    def make_invoice_row(invoice_id, month, status):
        line_item = {
            "description": "api",
            "quantity": 1,
            "unit_price_cents": 2,
            "total_cents": 2,
        }
        start = utc(2023, month)
        return (
            invoice_id,
            "t",
            start,
            start + DAY,
            2,
            json.dumps([line_item]),
            status,
            start,
        )

    def export_and_collect_ids(rows, months=None):
        source_path = (
            f"{write_tables(tmp_path / 'data', invoices=rows)}/invoices.parquet"
        )
        invoices.export_ledger(
            spark, source_path, f"{tmp_path}/ledger", f"{tmp_path}/bad", months
        )
        ledger_df = FolderTable(spark, f"{tmp_path}/ledger", layouts.LEDGER).read()
        return [
            invoice_id for (invoice_id,) in collect_sorted_rows(ledger_df, "invoice_id")
        ]

    assert export_and_collect_ids(
        [make_invoice_row(n, n, "finalized") for n in (1, 2, 3)]
    ) == [1, 2, 3]
    assert export_and_collect_ids(
        [make_invoice_row(2, 2, "void"), make_invoice_row(4, 3, "finalized")]
    ) == [1, 4]
    jan_and_mar_rows = [
        make_invoice_row(5, 1, "finalized"),
        make_invoice_row(6, 3, "finalized"),
    ]
    assert export_and_collect_ids(jan_and_mar_rows, Period.month(2023, 1)) == [4, 5]


@pytest.fixture
def two_versions(tmp_path):
    """Create billing tables with two pricing plan versions and five days of 10-unit usage.

    The first version charges 2 cents per unit; the second, effective mid-January, charges 3.
    """
    days = [utc(2023, 12, 31), *[utc(2024, 1, day) for day in (1, 19, 20, 31)]]
    prices = {utc(2023, 1): 2, utc(2024, 1, 15): 3}
    data_dir = write_tables(
        tmp_path / "data",
        usage_aggregates=[
            ("t", "api", "1 day", day, day + DAY, 10.0, 1, day) for day in days
        ],
        tenants=[(name, name, 1, utc(2023, 1)) for name in ("t", "idle")],
        pricing_plans=[
            (
                "t",
                "api",
                json.dumps({"type": "per_request", "unit_price_cents": cents}),
                effective_from,
            )
            for effective_from, cents in prices.items()
        ],
    )
    return BillingTables.at(data_dir)


def test_write_invoices_overwrites_only_matching_month_and_tenants(
    spark, two_versions, work
):
    def totals(as_of, **options):
        invoices.write_invoices(spark, two_versions, work, as_of=at(as_of), **options)
        documents_df = invoices.documents_table(spark, work).read()
        rows = collect_sorted_rows(
            documents_df, "period_start", "tenant_id", "total_cents"
        )
        return [
            f"{start.month} {tenant_id} {cents}" for start, tenant_id, cents in rows
        ]

    assert totals("2024-01-20T00:00") == ["1 idle 0", "1 t 100"]
    assert totals("2024-01-20T12:00", effective_only=True) == ["1 idle 0", "1 t 50"]
    january_totals = ["1 idle 0", "1 nobody 0", "1 t 150"]
    assert (
        totals("2024-01-31T23:59:59", tenant_ids=["t", "nobody", "t"]) == january_totals
    )
    assert totals("2024-02-01T00:00") == [*january_totals, "2 idle 0", "2 t 0"]


def test_rebilling_one_month_preserves_other_months(spark, two_versions, work):
    invoices.write_monthly_invoices(spark, two_versions, work)
    invoices.write_monthly_invoices(
        spark, two_versions, work, months=DECEMBER, effective_only=True
    )
    documents_df = invoices.documents_table(spark, work).read()
    totals = collect_sorted_rows(documents_df, "period_start", "total_cents")
    assert totals == [(DECEMBER.start, 20), (DECEMBER.end, 200)]


def test_invoice_json_keeps_null_line_items_for_tenant_without_usage(
    spark, two_versions, work
):
    invoices.write_invoices(
        spark, two_versions, work, as_of=utc(2024, 1, 2), tenant_ids=["idle"]
    )
    (json_path,) = Path(work, "documents").glob("*/*.json")
    assert json.loads(json_path.read_text()) == {
        "tenant_id": "idle",
        "period_start": "2024-01-01T00:00:00.000000Z",
        "period_end": "2024-01-02T00:00:00.000000Z",
        "line_items": None,
        "total_cents": 0,
        "generated_at": "2024-01-02T00:00:00.000000Z",
    }

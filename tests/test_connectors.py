"""Tests for the JDBC and Kafka connectors. The database is Derby, embedded in the test JVM."""

import json
import math
import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import isnan, spark_partition_id

from tallymill.functions.times import DAY, MINUTE, Period, utc
from tallymill.jobs.aggregates import backfill, upsert_window_updates
from tallymill.jobs.closing import Books, close_books
from tallymill.jobs.imports import import_accounts
from tallymill.jobs.invoices import documents_table, write_invoices
from tallymill.jobs.migration import copy_tables
from tallymill.plans.data_folder import DataFolder
from tallymill.schemas import EVENT_LOG, TABLES, USAGE_AGGREGATES, WINDOW_UPDATES
from tallymill.sources import layouts
from tallymill.sources.database_table import Database, DatabaseTable
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import BillingTables, open_table, read_table
from tallymill.streaming.live_usage import (
    read_fired_windows,
    start_live_usage,
    start_window_firing,
)
from tests.support import assert_invoices_finalized, make_dataframe, collect_sorted_rows

MONDAY = utc(2024, 1, 1)
TOPIC = "kafka://a.invalid:9092/usage"


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def day(event_type, quantity, start=MONDAY):
    return ("t", event_type, "1 day", start, start + DAY, quantity, 1, MONDAY)


def make_log_records(spark, events):
    """Build an event log from (seq, seconds after MONDAY, event type), arriving in `seq` order."""

    def make_record(seq, seconds, event_type):
        event_time = (MONDAY + seconds * MINUTE / 60).isoformat()
        event = {
            "event_id": "e",
            "tenant_id": "t",
            "type": event_type,
            "timestamp": event_time,
        }
        return (seq, 0, seq, MONDAY + seq * MINUTE, True, "t", json.dumps(event))

    return make_dataframe(spark, EVENT_LOG, [make_record(*event) for event in events])


def stored(spark, url, layout, rows):
    table = open_table(spark, url, layout)
    table.create()
    table.upsert(make_dataframe(spark, layout.schema, rows))
    return table


def test_upsert_replaces_totals_and_distinguishes_keys_with_trailing_spaces(spark, url):
    stored(spark, url, layouts.AGGREGATES, [day("api", 10.0), day("api ", 1.0)])
    updates = [day("api", 12.0), day("api", 3.0, utc(2024, 3))]
    table = stored(spark, url, layouts.AGGREGATES, updates)
    assert collect_sorted_rows(table.read()) == [*updates, day("api ", 1.0)]
    assert collect_sorted_rows(table.read(Period.month(2024, 3))) == updates[1:]


def test_jdbc_reads_are_split_evenly_across_configured_partitions(spark, url):
    window_starts = [
        utc(1970, 1),
        utc(2030, 1),
        *[MONDAY + n * MINUTE for n in range(238)],
    ]
    stored(
        spark,
        url,
        layouts.AGGREGATES,
        [day("api", 1.0, start) for start in window_starts],
    )
    for database, num_partitions in [
        (Database(url), 8),
        (Database(url, {"numPartitions": "3"}), 3),
    ]:
        df = DatabaseTable(spark, database, layouts.AGGREGATES).read()
        partition_sizes = collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
        assert partition_sizes == [(240 // num_partitions,)] * num_partitions


def test_backfill_and_live_usage_quarantine_oversized_keys(spark, url, tmp_path):
    rows = [(n, "t", str(n), "x" * n, 1.0, None, MONDAY, MONDAY) for n in (1, 4001)]
    make_dataframe(spark, TABLES["usage_events"], rows).write.parquet(
        f"{tmp_path}/events"
    )
    start_live_usage(
        spark, f"{tmp_path}/events", url, f"{tmp_path}/c"
    ).awaitTermination()
    quarantined_df = FolderTable(
        spark, f"{tmp_path}/c/quarantine", layouts.REJECTED_TOTALS
    ).read()
    assert collect_sorted_rows(quarantined_df, "reason") == [("unstorable_key",)] * 3

    backfill(
        spark,
        f"{tmp_path}/events",
        url,
        Period.month(2024, 1),
        quarantine=f"{tmp_path}/bad",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad"), "id") == [(4001,)]
    assert (
        collect_sorted_rows(
            open_table(spark, url, layouts.AGGREGATES).read(), "event_type"
        )
        == [("x",)] * 3
    )


def test_import_quarantines_oversized_keys_and_loads_valid_rows(spark, url, tmp_path):
    oversized_key = "x" * 4001
    plan_keys = [("t", "api"), ("t", oversized_key), (oversized_key, "api")]
    rows_by_table = {
        "tenant_imports": [
            (n, key, "N", 1, MONDAY, MONDAY)
            for n, key in enumerate(["t", oversized_key])
        ],
        "plan_imports": [
            (n, *key, "{}", MONDAY, MONDAY) for n, key in enumerate(plan_keys)
        ],
    }
    for name, rows in rows_by_table.items():
        make_dataframe(spark, TABLES[name], rows).write.parquet(f"{tmp_path}/{name}")
    import_accounts(
        spark,
        *[f"{tmp_path}/{name}" for name in rows_by_table],
        url,
        url,
        f"{tmp_path}/bad",
    )

    assert collect_sorted_rows(
        open_table(spark, url, layouts.TENANTS).read(), "id"
    ) == [("t",)]
    plans_df = open_table(spark, url, layouts.PLANS).read()
    assert collect_sorted_rows(plans_df, "tenant_id", "event_type") == [("t", "api")]
    for entity, rejected_seqs in [("tenants", [1]), ("plans", [1, 2])]:
        actual = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/bad/{entity}"), "seq", "reason"
        )
        assert actual == [(seq, "unstorable_key") for seq in rejected_seqs]


def test_backfill_corrects_aggregates_in_database(spark, url):
    stored(
        spark, url, layouts.AUDIT_LOG, [(1, "t", "e", "api", 2.0, None, MONDAY, MONDAY)]
    )
    initial_rows = [day("api", 9.0), day("gone", 1.0), day("api", 5.0, MONDAY + DAY)]
    table = stored(spark, url, layouts.AGGREGATES, initial_rows)
    backfill(spark, url, url, Period(MONDAY, MONDAY + DAY), now=MONDAY)
    assert collect_sorted_rows(table.read().where("window_duration = '1 day'")) == [
        day("api", 2.0),
        initial_rows[2],
    ]
    assert table.read().count() == 4


def test_close_books_on_database_matches_reference(spark, url, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    for name, layout in layouts.STORED_LAYOUTS.items():
        table = open_table(spark, url, replace(layout, schema=TABLES[name]))
        table.create()
        table.append(data.read(name))
    input_paths = [
        data.path(name) for name in ("tenant_imports", "plan_imports", "event_log")
    ]
    months = Period(utc(2023, 12), utc(2024, 2))
    now = utc(2024, 2, 1, 12)
    close_books(spark, months, *input_paths, Books.at(url), str(tmp_path), now=now)
    assert_invoices_finalized(read_table(spark, url, "invoices"), awkward_dir)


def test_non_finite_totals_are_read_back_as_nan(spark, url):
    table = stored(
        spark, url, layouts.AGGREGATES, [day("a", math.nan), day("b", math.inf)]
    )
    assert collect_sorted_rows(table.read(), isnan("total_quantity")) == [
        (True,),
        (True,),
    ]


def test_failed_merge_is_rolled_back_and_retried(spark, url, monkeypatch):
    table = stored(
        spark, url, layouts.AGGREGATES, [day("api", 10.0), day("other", 1.0)]
    )
    original = table.merge_statements
    failing_merges = [["DELETE FROM usage_aggregates", "NO SUCH SQL"]]
    monkeypatch.setattr(
        table,
        "merge_statements",
        lambda staging: failing_merges.pop() if failing_merges else original(staging),
    )
    table.upsert(make_dataframe(spark, USAGE_AGGREGATES, [day("api", 12.0)]))
    assert not failing_merges
    assert collect_sorted_rows(table.read()) == [day("api", 12.0), day("other", 1.0)]


def test_generates_invoices_from_database_tables(spark, url, tmp_path):
    plan = ("t", "api", '{"type": "per_request", "unit_price_cents": 2}', MONDAY)
    stored(
        spark,
        url,
        layouts.AGGREGATES,
        [day("api", 10.0), day("api", 5.0, MONDAY - DAY)],
    )
    stored(spark, url, layouts.TENANTS, [("t", "name", 1, MONDAY)])
    stored(spark, url, layouts.PLANS, [plan])
    write_invoices(spark, BillingTables.at(url), str(tmp_path), as_of=utc(2024, 1, 20))
    assert collect_sorted_rows(
        documents_table(spark, str(tmp_path)).read(), "total_cents"
    ) == [(20,)]


def test_copying_tables_from_database_is_idempotent(spark, url, tmp_path):
    event = (1, "t", "e", "api", 2.0, None, MONDAY, MONDAY)
    rows_by_table = {"usage_aggregates": [day("api", 10.0)], "usage_events": [event]}
    for name, rows in rows_by_table.items():
        stored(spark, url, layouts.STORED_LAYOUTS[name], rows)
    for _ in range(2):
        copy_tables(spark, url, str(tmp_path), list(rows_by_table))
    assert {
        name: collect_sorted_rows(read_table(spark, str(tmp_path), name))
        for name in rows_by_table
    } == rows_by_table


def test_postgres_upserts_on_unique_key(spark):
    table = DatabaseTable(
        spark, Database("jdbc:postgresql://db.invalid/billing"), layouts.TENANTS
    )
    columns = '"id", "name", "seats", "created_at"'
    assert table.merge_statements("staged") == [
        f'INSERT INTO tenants ({columns}) SELECT {columns} FROM staged ON CONFLICT ("id") '
        'DO UPDATE SET "name" = EXCLUDED."name", "seats" = EXCLUDED."seats", '
        '"created_at" = EXCLUDED."created_at"'
    ]

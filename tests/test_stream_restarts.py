"""Streaming tests with varied micro-batch boundaries, restarts and failures after a batch write."""

import json
import os
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.functions.times import utc
from tallymill.jobs import invoices
from tallymill.jobs.invoices import documents_table
from tallymill.jobs.upkeep import list_obsolete
from tallymill.plans.data_folder import DataFolder
from tallymill.plans.live.queries import stream_usage
from tallymill.plans.registry import build_sql_statement
from tallymill.schemas import (
    EVENT_LOG,
    SUBMISSIONS,
    USAGE_EVENTS,
)
from tallymill.streaming.log_reader import start_log_reader
from tallymill.streaming.tier_alerts import start_tier_alerts
from tests.support import (
    make_arrow_table,
    collect_sorted_rows,
    fetch_sql_rows,
)

MONDAY = utc(2024, 1, 1)
SECOND = timedelta(seconds=1)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def make_submission(seq, arrival_time, event_id):
    body = json.dumps({"event_id": event_id, "tenant_id": "t", "type": "api"})
    return make_arrow_table(SUBMISSIONS, [(seq, arrival_time, body)])


def records(*events):
    """Build an event log table from (seq, seconds after Monday midnight, tenant) tuples.

    Each event has quantity 2^(seq % 50).
    """
    rows = []
    for seq, offset_seconds, tenant in events:
        event = {
            "event_id": "e",
            "tenant_id": tenant,
            "type": "api",
            "quantity": 2 ** (seq % 50),
        }
        payload = json.dumps(
            {**event, "timestamp": (MONDAY + offset_seconds * SECOND).isoformat()}
        )
        rows.append((seq, 0, seq, MONDAY + seq * SECOND, True, tenant, payload))
    return make_arrow_table(EVENT_LOG, rows)


def usage(row_id, occurred_at, ingested_at, resource="r"):
    row = (
        row_id,
        "t",
        str(row_id),
        "api",
        2.0**row_id,
        resource,
        occurred_at,
        ingested_at,
    )
    return make_arrow_table(USAGE_EVENTS, [row])


def assert_only_too_late_events_are_missing(totals_df, data_dir):
    expected_windows = fetch_sql_rows(
        data_dir,
        f"""SELECT tenant_id, event_type, window_duration, window_start, window_end,
            count(*) FILTER (NOT is_too_late), count(*), sum(amount)::VARCHAR::DOUBLE
        FROM ({build_sql_statement("event_windows")}) GROUP BY ALL""",
    )
    actual_by_window = {row[:5]: row[5:] for row in collect_sorted_rows(totals_df)}
    assert actual_by_window.keys() <= {row[:5] for row in expected_windows}
    for *key, min_count, max_count, full_total in expected_windows:
        total, count = actual_by_window.get(tuple(key), (0, 0))
        assert min_count <= count <= max_count
        assert count < max_count or total == full_total


def test_stream_usage_drops_only_too_late_events_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_only_too_late_events_are_missing(stream_usage(spark, data_dir), data_dir)

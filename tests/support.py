"""Helpers for building test tables and comparing query results."""

import math
import os
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.functions.times import as_utc
from tallymill.plans.registry import build_sql_statement
from tallymill.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

_feed_file_mtimes = count(1_700_000_000)


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a flat Spark DDL schema."""
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_dataframe(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_feed_file(feed_dir: Path, table: pa.Table) -> None:
    """Add a Parquet file to a feed with a later modification time than all previous files."""
    mtime = next(_feed_file_mtimes)
    feed_dir.mkdir(parents=True, exist_ok=True)
    staging_path = feed_dir / f"_{mtime}"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(feed_dir / f"{mtime}.parquet")


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Spy on a module's function and return a list that accumulates its return values."""
    original, results = getattr(module, name), []

    def spy(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    monkeypatch.setattr(module, name, spy)
    return results


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir, statement: str) -> list[tuple]:
    return _sorted_rows(run_sql(data_dir, statement))


def run_reference_query(data_dir, name: str) -> pa.Table:
    """Run the named `.sql` reference query in DuckDB against a data directory."""
    return run_sql(data_dir, build_sql_statement(name))


def assert_results_equal(df, expected: pa.Table, tolerance: float = 0.0) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles must match exactly by default."""
    actual = df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _values_equal(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


def assert_invoices_finalized(invoices_df, data_dir) -> None:
    """Assert that finalized invoice totals match the `close_books` reference query."""
    reference_rows = run_reference_query(data_dir, "close_books").to_pylist()
    expected = [row for row in reference_rows if row["finalized_invoices"]]
    period_starts = {row["period_start"] for row in reference_rows}
    finalized_df = invoices_df.where("status = 'finalized'")
    totals_df = finalized_df.groupBy("tenant_id", "period_start").sum("total_cents")
    assert [
        row for row in collect_sorted_rows(totals_df) if row[1] in period_starts
    ] == sorted(
        (row["tenant_id"], row["period_start"], row["finalized_cents"])
        for row in expected
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(value):
        return as_utc(value) if isinstance(value, datetime) else value

    def sort_key(value):
        if value is None or value != value or isinstance(value, (list, dict)):
            return (0, repr(value))
        return (1, value)

    columns = [
        [normalize(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(
        zip(*columns, strict=True), key=lambda row: [sort_key(value) for value in row]
    )


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple):
        return all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

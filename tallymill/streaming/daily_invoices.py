"""Streaming metering that also generates each tenant's month-to-date invoice once a day."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import (
    DAY,
    HOUR,
    Period,
    floor_time,
    from_micros,
    instant,
    add_duration,
)
from tallymill.jobs.invoices import documents_table, write_invoices_from_tables
from tallymill.operators.catalog import parse_plans
from tallymill.operators.lateness import DEFAULT_POLICY, LatenessPolicy
from tallymill.operators.windows import filter_daily_windows
from tallymill.schemas import INVOICE_DOCUMENTS, USAGE_AGGREGATES
from tallymill.scratch import materialize
from tallymill.sources.event_log import FolderLog, LogLocation, open_log
from tallymill.sources.files import HadoopFileSystem, write_once
from tallymill.sources.folder_table import FolderTable, create_empty_df
from tallymill.sources.layouts import TableLayout
from tallymill.sources.tables import BillingTables
from tallymill.streaming.metering import Meter
from tallymill.streaming.micro_batches import Step, cached

RUNNING_COUNTS = TableLayout(
    "running_counts",
    "as_of timestamp, tenant_id string, running_events bigint",
    ["as_of", "tenant_id"],
    time="as_of",
)

_MAX_CONCURRENT_RUNS = 3


def start_daily_invoices(
    spark: SparkSession,
    log: LogLocation,
    tables: BillingTables,
    invoices: str,
    too_late: str,
    quarantine: str,
    checkpoint: str,
    *,
    time_of_day: timedelta = 12 * HOUR,
    policy: LatenessPolicy = DEFAULT_POLICY,
    effective_only: bool = False,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Meter the log and generate invoices at each `time_of_day` (UTC) that follows a log record.

    Each invoice run persists a snapshot of the totals covering exactly the records logged before
    it. Invoices are generated from that snapshot, concurrently with metering, into a per-run folder
    under `invoices`. A run is due once the log has passed its scheduled time. A job that stops
    after catching up also writes a provisional version of the next run, which the next job
    overwrites.
    """
    meter = Meter(spark, tables.aggregates, too_late, quarantine, policy)
    backlog_end = _get_backlog_end(spark, log) if interval is None else None

    def read_month_to_date(as_of: datetime) -> DataFrame:
        month = Period(as_of, as_of).whole_months()
        return filter_daily_windows(meter.table.read(month), month)

    def write_run(
        as_of: datetime, daily_totals: DataFrame, tenants: DataFrame, plans: DataFrame
    ) -> None:
        folder = _get_run_folder(invoices, as_of)
        write_invoices_from_tables(
            daily_totals, tenants, plans, folder, as_of, effective_only=effective_only
        )
        today_totals = daily_totals.where(
            col("window_start") == floor_time(instant(as_of), DAY)
        )
        counts = today_totals.groupBy("tenant_id").agg(
            F.sum("event_count").alias("running_events")
        )
        run_counts = counts.withColumn("as_of", instant(as_of))
        _open_running_counts(spark, folder).replace(run_counts, where=lit(True))

    def meter_and_invoice(
        batch: DataFrame,
        step: Step,
        due_runs: list[datetime],
        provisional_run: datetime | None,
    ) -> None:
        _, tenants, plans = tables.read(spark)
        # Broadcast joins would send both tables through the driver again for every run.
        tenants, plans = tenants.hint("merge"), plans.hint("merge")
        futures: list[Future] = []

        # All runs use the same plans DataFrame, so Spark reuses the cached catalog across them.
        with cached(parse_plans(plans)), ThreadPoolExecutor(
            _MAX_CONCURRENT_RUNS
        ) as pool:

            def submit_run(as_of: datetime) -> None:
                # On batch replay the table holds newer totals, so reuse the original snapshot.
                snapshot_path = f"{_get_run_folder(invoices, as_of)}/totals"
                write_once(read_month_to_date(as_of), snapshot_path)
                daily_totals = spark.read.schema(USAGE_AGGREGATES).parquet(
                    snapshot_path
                )
                thread_target = inheritable_thread_target(spark)(write_run)
                futures.append(
                    pool.submit(thread_target, as_of, daily_totals, tenants, plans)
                )

            meter.process(batch, step, due_runs, submit_run)
            if provisional_run:
                write_run(
                    provisional_run,
                    materialize(read_month_to_date(provisional_run)),
                    tenants,
                    plans,
                )
        for future in futures:
            future.result()

    def process_batch(batch: DataFrame, step: Step) -> None:
        next_run = add_duration(
            floor_time(add_duration("logged_at", -time_of_day), DAY), DAY + time_of_day
        )
        run_times = {
            time for (time,) in batch.select(unix_micros(next_run)).distinct().collect()
        }
        if (pending_run := step.noted().get("awaited")) is not None:
            run_times = {
                pending_run,
                *(time for time in run_times if time > pending_run),
            }
        runs = sorted(run_times)
        due_runs = [from_micros(time) for time in runs[:-1]]
        provisional_run = from_micros(runs[-1]) if runs and interval is None else None
        if provisional_run and backlog_end and provisional_run <= backlog_end:
            # The run is due in a later batch of this job, which would overwrite provisional output.
            provisional_run = None
        if due_runs or provisional_run:
            meter_and_invoice(batch, step.part("meter"), due_runs, provisional_run)
        else:
            meter.process(batch, step.part("meter"))
        step.note(awaited=max(runs, default=None))

    HadoopFileSystem(spark, invoices).make_folder(invoices)
    return meter.start(log, process_batch, checkpoint, interval)


def read_runs(spark: SparkSession, invoices: str) -> DataFrame:
    """Return the invoice line count, total and current-day event count per run and tenant."""
    documents = create_empty_df(spark, INVOICE_DOCUMENTS)
    counts = create_empty_df(spark, RUNNING_COUNTS.schema)
    for run in HadoopFileSystem(spark, invoices).entries(invoices):
        if (counts_table := _open_running_counts(spark, run.location)).exists():
            documents = documents.union(documents_table(spark, run.location).read())
            counts = counts.union(counts_table.read())
    summaries = documents.select(
        col("generated_at").alias("as_of"),
        "tenant_id",
        array_size("line_items").cast("bigint").alias("line_count"),
        "total_cents",
    )
    return summaries.join(counts.hint("merge"), ["as_of", "tenant_id"], "left").fillna(
        0
    )


def _get_backlog_end(spark: SparkSession, log: LogLocation) -> datetime | None:
    """Return the latest committed `logged_at` of a rate-limited folder log, otherwise None."""
    source = open_log(log)
    if not (isinstance(source, FolderLog) and source.feed.files_per_batch):
        return None
    (latest_micros,) = (
        source.read(spark)
        .where("committed")
        .agg(unix_micros(F.max("logged_at")))
        .first()
    )
    return None if latest_micros is None else from_micros(latest_micros)


def _get_run_folder(invoices: str, as_of: datetime) -> str:
    return f"{invoices}/{as_of:%Y-%m-%dT%H%M}"


def _open_running_counts(spark: SparkSession, run_folder: str) -> FolderTable:
    return FolderTable(spark, f"{run_folder}/running_counts", RUNNING_COUNTS)

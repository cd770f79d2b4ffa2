"""Monthly spend per tenant, updated incrementally as daily totals are emitted and corrected."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.amounts import (
    WIDE_INTEGER_TYPE,
    to_long_cents,
    to_wide_integer,
)
from tallymill.functions.times import Period, instant
from tallymill.operators.pricing import price_daily_usage
from tallymill.operators.skew import bloom_prefilter
from tallymill.operators.windows import (
    filter_daily_windows,
    has_series_key,
    get_latest_updates,
)
from tallymill.schemas import SERIES_KEY, WINDOW_KEY, WINDOW_UPDATES
from tallymill.scratch import materialize
from tallymill.sources.feeds import Feed, as_feed
from tallymill.sources.files import write_once
from tallymill.sources.folder_table import FolderTable, create_empty_df
from tallymill.sources.layouts import TableLayout
from tallymill.sources.tables import BillingTables
from tallymill.streaming.micro_batches import (
    KeyedRows,
    Step,
    has_committed,
    start_steps,
)

SPEND = TableLayout(
    "spend",
    "tenant_id string, period_start timestamp, line_count bigint, total_cents bigint",
    ["tenant_id", "period_start"],
    time="period_start",
)

# Each day's latest charge and the update it came from. Totals from the initial snapshot have null
# `emitted_at` and `seq`.
_CHARGED_DAYS_SCHEMA = (
    "tenant_id string, event_type string, window_duration string, window_start timestamp, "
    f"emitted_at timestamp, seq bigint, line_count bigint, cents {WIDE_INTEGER_TYPE}"
)
_TENANT_TOTALS_SCHEMA = (
    f"tenant_id string, line_count bigint, cents {WIDE_INTEGER_TYPE}"
)
_UPDATE_KEY = [*WINDOW_KEY, "emitted_at", "seq"]


def start_live_spend(
    spark: SparkSession,
    updates: Feed | str,
    tables: BillingTables,
    period: Period,
    spend: str,
    checkpoint: str,
    *,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Initialize each tenant's spend from the stored totals, then apply deltas for updated days.

    Updates may arrive out of order: each day counts once, using its latest emitted total. Only
    updated days are repriced, using the seats and plans read at processing time.
    """
    target = FolderTable(spark, spend, SPEND)
    snapshot_path = f"{checkpoint}/start"

    def upsert_spend(totals: DataFrame) -> None:
        columns = {
            "period_start": instant(period.start),
            "total_cents": to_long_cents("cents"),
        }
        target.amend(totals.withColumns(columns), settled=lit(False))

    def process_batch(batch: DataFrame, step: Step) -> None:
        daily_state = KeyedRows(step, _CHARGED_DAYS_SCHEMA, WINDOW_KEY)
        state_charges = daily_state.read(
            lambda df: bloom_prefilter(df, batch, WINDOW_KEY)
        )
        old_charges = materialize(
            get_latest_updates(
                state_charges.union(bloom_prefilter(snapshot, batch, WINDOW_KEY))
            )
        )
        latest_updates = get_latest_updates(
            batch.unionByName(old_charges, allowMissingColumns=True)
        )
        _, tenants, plans = tables.read(spark, period)
        plans = plans.join(batch, SERIES_KEY, "left_semi")
        repriced = _compute_daily_charges(
            latest_updates.where(isnull("line_count")), tenants, plans
        )
        new_charges = daily_state.write(repriced, still_needed=lit(True))

        superseded = old_charges.join(new_charges, WINDOW_KEY, "left_semi")
        tenant_state = KeyedRows(
            step.part("tenants"), _TENANT_TOTALS_SCHEMA, ["tenant_id"]
        )
        old_totals = tenant_state.read(
            lambda df: df.join(new_charges, "tenant_id", "left_semi")
        )
        initial_charges = bloom_prefilter(snapshot, new_charges, ["tenant_id"]).join(
            old_totals, "tenant_id", "left_anti"
        )
        contributions = [
            old_totals,
            initial_charges.join(new_charges, "tenant_id", "left_semi"),
            new_charges,
            superseded.withColumns(
                {name: -col(name) for name in ("line_count", "cents")}
            ),
        ]
        upsert_spend(
            tenant_state.write(_sum_by_tenant(*contributions), still_needed=lit(True))
        )

    is_new_checkpoint = not has_committed(spark, checkpoint)
    if is_new_checkpoint:
        aggregates, tenants, plans = tables.read(spark, period)
        initial_updates = create_empty_df(spark, WINDOW_UPDATES).unionByName(
            aggregates, allowMissingColumns=True
        )
        write_once(
            _compute_daily_charges(
                filter_daily_windows(initial_updates, period), tenants, plans
            ),
            snapshot_path,
        )
    snapshot = spark.read.schema(_CHARGED_DAYS_SCHEMA).parquet(snapshot_path)
    if is_new_checkpoint:
        upsert_spend(_sum_by_tenant(snapshot))
    daily_updates = filter_daily_windows(
        as_feed(updates).stream(spark, WINDOW_UPDATES), period
    ).where(has_series_key())
    return start_steps(daily_updates, process_batch, checkpoint, interval)


def _compute_daily_charges(
    daily_totals: DataFrame, tenants: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return the line count and charge in cents per daily total. Both are 0 if no plan applies."""
    priced = price_daily_usage(daily_totals, tenants, plans).select(
        *_UPDATE_KEY, "total_cents"
    )
    cents = to_wide_integer(coalesce(F.sum(to_wide_integer("total_cents")), lit(0)))
    return (
        priced.unionByName(daily_totals.select(*_UPDATE_KEY), allowMissingColumns=True)
        .groupBy(*_UPDATE_KEY)
        .agg(count("total_cents").alias("line_count"), cents.alias("cents"))
    )


def _sum_by_tenant(*dfs: DataFrame) -> DataFrame:
    combined = reduce(
        DataFrame.union, [df.select("tenant_id", "line_count", "cents") for df in dfs]
    )
    return combined.groupBy("tenant_id").agg(
        F.sum("line_count").alias("line_count"),
        to_wide_integer(F.sum("cents")).alias("cents"),
    )


def read_spend(spark: SparkSession, spend: str) -> DataFrame:
    """Return the spend of tenants with at least one priced line item."""
    return FolderTable(spark, spend, SPEND).read().where("line_count > 0")

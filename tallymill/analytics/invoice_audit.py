"""Data quality checks for stored invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallymill.functions.columns import (
    with_columns_no_pushdown,
    make_struct,
    integer_divide,
)
from tallymill.operators import ordered
from tallymill.operators.stored_invoices import (
    STATUSES,
    finalized,
    lines_cents,
    with_parsed_lines,
)
from tallymill.scratch import materialize

_PAGE = 32


def validate_invoices(invoices: DataFrame, tenants: DataFrame) -> DataFrame:
    """Validate invoice lines, total, period, status and tenant, returning one row per violation."""
    with_line_totals = with_columns_no_pushdown(
        with_parsed_lines(invoices),
        is_sound=isnotnull("lines"),
        lines_cents=lines_cents(),
    )
    known_tenants = tenants.select(
        col("id").alias("tenant_id"), lit(True).alias("is_known")
    )
    violations = array(
        when(~col("is_sound"), "bad_lines"),
        when(
            col("is_sound") & ~equal_null("lines_cents", "total_cents"),
            "total_mismatch",
        ),
        when(col("period_end") <= col("period_start"), "bad_period"),
        when(~col("status").isin(STATUSES), "bad_status"),
        when(isnull("is_known"), "unknown_tenant"),
    )
    return with_line_totals.join(known_tenants, "tenant_id", "left").select(
        col("id").alias("invoice_id"),
        explode(array_compact(violations)).alias("problem"),
        "tenant_id",
        "total_cents",
        "lines_cents",
    )


def find_overlapping_invoices(invoices: DataFrame) -> DataFrame:
    """Find pairs of finalized invoices with overlapping billing periods for the same tenant.

    A sweep line ranks each tenant's invoices by start time. An invoice overlaps exactly those
    later invoices that start before it ends, and their ranks are contiguous. A range join on
    buckets of 32 ranks makes the cost scale with the number of overlaps rather than all pairs.
    """
    finalized_invoices = finalized(invoices).where("period_start < period_end")
    # Ends sort before starts at the same timestamp, so adjacent periods do not overlap.
    endpoints = array(
        make_struct(at="period_start", is_start=lit(True)),
        make_struct(at="period_end", is_start=lit(False)),
    )
    invoice_struct = struct("id", "period_start", "period_end", "total_cents")
    start_counts = ordered.prefix_scan(
        finalized_invoices.select(
            "tenant_id", "id", invoice_struct.alias("bill"), inline(endpoints)
        ),
        ["tenant_id"],
        ["at", "is_start", "id"],
        started=ordered.running_sum(col("is_start").cast("bigint")),
    )
    rank_ranges = materialize(
        start_counts.groupBy("tenant_id", "bill").agg(
            F.min("started").alias("number"), F.max("started").alias("last_partner")
        )
    )

    def get_bucket(rank: Column) -> Column:
        return integer_divide(rank, lit(_PAGE))

    earlier = rank_ranges.where("last_partner > number").withColumn(
        "page",
        explode(
            sequence(get_bucket(col("number") + 1), get_bucket(col("last_partner")))
        ),
    )
    later = rank_ranges.select(
        "tenant_id",
        get_bucket(col("number")).alias("page"),
        col("number").alias("partner"),
        col("bill").alias("other"),
    )
    is_duplicate = col("bill").dropFields("id") == col("other").dropFields("id")
    return (
        earlier.join(later, ["tenant_id", "page"])
        .where("partner > number AND partner <= last_partner")
        .select(
            least("bill.id", "other.id").alias("first_id"),
            greatest("bill.id", "other.id").alias("second_id"),
            "tenant_id",
            col("other.period_start").alias("overlap_start"),
            least("bill.period_end", "other.period_end").alias("overlap_end"),
            is_duplicate.alias("same_bill"),
        )
    )

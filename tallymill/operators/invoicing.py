"""Build invoices from priced daily usage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tallymill.functions.amounts import (
    WIDE_INTEGER_TYPE,
    to_long_cents,
    sum_cents,
    to_wide_integer,
)
from tallymill.functions.columns import make_struct, integer_divide
from tallymill.functions.prices import whole_units
from tallymill.functions.times import (
    Period,
    from_micros,
    instant,
    utc_midnight,
    month_start,
    utc_date,
)
from tallymill.operators import ordered
from tallymill.operators.pricing import filter_charges
from tallymill.operators.skew import prepare_skew_join_lookup
from tallymill.scratch import materialize

LINE_FIELDS = ["description", "quantity", "unit_price_cents", "total_cents"]
LINE_ORDER = ["window_start", "description", "effective_at"]


def build_invoice_lines(priced: DataFrame) -> DataFrame:
    """Build one invoice line per day and plan version that has a price.

    The unit price is the total divided by the whole units, truncated to cents, so it is only
    indicative: multiplying it by the quantity may not give the total.
    """
    units = greatest(lit(1), whole_units("quantity"))
    return filter_charges(priced).select(
        "tenant_id",
        "window_start",
        "effective_at",
        col("event_type").alias("description"),
        "quantity",
        integer_divide("total_cents", units).alias("unit_price_cents"),
        "total_cents",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `line_no` and running total (`running_cents`) within its tenant's invoice.

    This is the invoice in flat form. Unlike a nested one, it need not fit into a single row.
    """
    numbered = ordered.prefix_scan(
        materialize(lines),
        ["tenant_id"],
        LINE_ORDER,
        line_no=ordered.position(),
        running_cents=ordered.running_sum(to_wide_integer("total_cents")),
    )
    return numbered.withColumn("running_cents", to_long_cents("running_cents"))


def _invoice_total_aggs() -> list[Column]:
    return [
        count("*").alias("line_count"),
        sum_cents("total_cents").alias("total_cents"),
    ]


def invoice_totals(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate `line_count` and `total_cents` by tenant and any additional `group_cols`."""
    return lines.groupBy("tenant_id", *group_cols).agg(*_invoice_total_aggs())


def nest_lines(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate like `invoice_totals`, also collecting the sorted lines into `line_items`.

    An invoice has one line per day and plan version, however many events the tenant sent.
    """
    keyed_lines = collect_list(struct(*LINE_ORDER, struct(*LINE_FIELDS).alias("line")))
    line_items = sort_array(keyed_lines)["line"].alias("line_items")
    return lines.groupBy("tenant_id", *group_cols).agg(
        line_items, *_invoice_total_aggs()
    )


def build_invoices(
    lines: DataFrame, tenant_ids: DataFrame, period: Period, generated_at: datetime
) -> DataFrame:
    """Build one invoice per row of `tenant_ids` from the lines for `period`.

    An inactive or unknown tenant gets null `line_items` and a total of 0.
    """
    return tenant_ids.join(nest_lines(lines), "tenant_id", "left").select(
        "tenant_id",
        instant(period.start).alias("period_start"),
        instant(period.end).alias("period_end"),
        "line_items",
        coalesce("total_cents", lit(0)).alias("total_cents"),
        instant(generated_at).alias("generated_at"),
    )


def build_monthly_invoices(lines: DataFrame, generated_at: datetime) -> DataFrame:
    """Build one invoice per tenant and calendar month that has lines."""
    return nest_lines(lines, month_start("window_start").alias("period_start")).select(
        "tenant_id",
        "period_start",
        utc_midnight(add_months(utc_date("period_start"), 1)).alias("period_end"),
        "line_items",
        "total_cents",
        instant(generated_at).alias("generated_at"),
    )


def get_requested_period(requests: DataFrame) -> Period:
    """Return the period from the start of the earliest requested month to the latest request."""
    start = F.min(month_start("requested_at"))
    end = F.max("requested_at")
    bounds = requests.agg(unix_micros(start), unix_micros(end)).first()
    return Period(*[from_micros(bound or 0) for bound in bounds])


def build_invoice_responses(requests: DataFrame, priced: DataFrame) -> DataFrame:
    """Return each request's month-to-date bill as of the request time, with an HTTP `status`.

    Only completed days count, so no response includes the last day of a month. Each request joins
    to a single row holding up to 31 daily totals for its tenant and month.
    """
    daily_totals = (
        filter_charges(priced)
        .groupBy(
            "tenant_id", month_start("window_start").alias("period_start"), "window_end"
        )
        .agg(
            count("*").alias("lines"),
            F.sum(to_wide_integer("total_cents")).alias("cents"),
        )
    )
    tenant_months = daily_totals.groupBy("tenant_id", "period_start").agg(
        collect_list(make_struct(end="window_end", lines="lines", cents="cents")).alias(
            "days"
        )
    )
    distinct_requests = requests.distinct().withColumn(
        "period_start", month_start("requested_at")
    )
    completed_days = F.filter("days", lambda day: day["end"] <= col("requested_at"))

    def sum_field(field: str) -> Column:
        zero = lit(0).cast(WIDE_INTEGER_TYPE)
        return to_long_cents(
            aggregate(
                completed_days, zero, lambda acc, day: to_wide_integer(acc + day[field])
            )
        )

    has_tenant_id = col("tenant_id") != ""
    return distinct_requests.join(
        prepare_skew_join_lookup(tenant_months), ["tenant_id", "period_start"], "left"
    ).select(
        "request_id",
        "tenant_id",
        when(has_tenant_id, 200).otherwise(400).alias("status"),
        when(has_tenant_id, col("period_start")).alias("period_start"),
        when(has_tenant_id, col("requested_at")).alias("period_end"),
        when(has_tenant_id, sum_field("lines")).alias("line_count"),
        when(has_tenant_id, sum_field("cents")).alias("total_cents"),
    )

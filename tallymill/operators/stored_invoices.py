"""Operations on invoice table rows: drafts, status changes, lookups and ledger lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    desc,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallymill.functions import json_values as js
from tallymill.functions.amounts import WIDE_INTEGER_TYPE, is_finite, to_wide_integer
from tallymill.functions.columns import all_of, with_columns_no_pushdown, bind_once
from tallymill.functions.times import Period, month_start
from tallymill.operators.skew import prepare_skew_join_lookup, first_per_key

DRAFT = "draft"
FINALIZED = "finalized"
VOID = "void"
STATUSES = [DRAFT, FINALIZED, VOID]

_LINE_SCHEMA = (
    StructType()
    .add("description", "string")
    .add("quantity", "double")
    .add("unit_price_cents", "long")
    .add("total_cents", "long")
)


def finalized(invoices: DataFrame) -> DataFrame:
    return invoices.where(col("status") == FINALIZED)


def to_invoice_rows(documents: DataFrame, status: str = DRAFT) -> DataFrame:
    """Convert invoice documents to table rows without ids. Null line items are stored as `[]`."""
    if status not in STATUSES:
        raise ValueError(f"An invoice's status is one of {STATUSES}, not {status!r}.")
    return documents.select(
        "tenant_id",
        "period_start",
        "period_end",
        "total_cents",
        coalesce(to_json("line_items"), lit("[]")).alias("line_items"),
        lit(status).alias("status"),
        col("generated_at").alias("created_at"),
    )


def resolve_drafts(invoices: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the drafts among one period's invoices, each with its new status.

    A tenant's latest draft is finalized, unless the tenant already has a finalized invoice.
    All other drafts are voided. Ties are broken in favor of `run_id`, then the highest id.
    """
    candidates = invoices.where(col("status").isin(DRAFT, FINALIZED))
    run_tiebreaker = [col("run_id").eqNullSafe(run_id).desc()] if run_id else []
    precedence = [
        col("status") == DRAFT,
        desc("created_at"),
        *run_tiebreaker,
        desc("id"),
    ]
    finalized_ids = first_per_key(candidates, ["tenant_id"], precedence).select(
        "id", lit(FINALIZED).alias("status")
    )
    drafts = invoices.where(col("status") == DRAFT).drop("status")
    return drafts.join(finalized_ids, "id", "left").fillna({"status": VOID})


def find_invoices(
    invoices: DataFrame,
    tenant_ids: DataFrame | None = None,
    starting_in: Period | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return the invoices that match all given filters. `tenant_ids` may contain duplicates."""
    filtered = invoices
    if starting_in is not None:
        filtered = filtered.where(starting_in.contains("period_start"))
    if status is not None:
        filtered = filtered.where(col("status") == status)
    if tenant_ids is not None:
        tenant_lookup = prepare_skew_join_lookup(
            tenant_ids.select("tenant_id").distinct()
        )
        filtered = filtered.join(tenant_lookup, "tenant_id", "left_semi")
    return filtered.select(*invoices.columns)


def with_parsed_lines(invoices: DataFrame) -> DataFrame:
    """Parse `line_items` into `lines`, which is null unless every line has all four fields."""
    wrapped = concat(lit('{"lines":'), "line_items", lit("}"))
    parsed = js.parse_strict(
        wrapped, StructType().add("lines", ArrayType(_LINE_SCHEMA))
    )["lines"]

    def is_valid_line(line: Column) -> Column:
        not_null_checks = [line[name].isNotNull() for name in _LINE_SCHEMA.fieldNames()]
        return all_of(*not_null_checks, is_finite(line["quantity"]))

    return with_columns_no_pushdown(
        invoices,
        lines=bind_once(
            parsed, lambda lines: when(forall(lines, is_valid_line), lines)
        ),
    )


def lines_cents() -> Column:
    """Sum `total_cents` over `lines`; null if they are malformed or the sum overflows 64 bits."""
    zero = lit(0).cast(WIDE_INTEGER_TYPE)
    total = aggregate(
        "lines", zero, lambda acc, line: to_wide_integer(acc + line["total_cents"])
    )
    return total.try_cast("bigint")


def as_documents(invoices_with_lines: DataFrame) -> DataFrame:
    """Convert invoice rows with valid lines to documents; the inverse of `to_invoice_rows`."""
    return invoices_with_lines.where(isnotnull("lines")).select(
        "tenant_id",
        "period_start",
        "period_end",
        when(size("lines") > 0, col("lines")).alias("line_items"),
        "total_cents",
        col("created_at").alias("generated_at"),
    )


def ledger_lines(invoices_with_lines: DataFrame) -> DataFrame:
    """Explode invoices into one row per line, numbered from 1 within each invoice."""
    return invoices_with_lines.select(
        "*", posexplode("lines").alias("place", "line")
    ).select(
        col("id").alias("invoice_id"),
        (col("place") + 1).alias("line_no"),
        "tenant_id",
        month_start("period_start").alias("month_start"),
        "line.*",
    )

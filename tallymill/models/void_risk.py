"""Predict which new invoices are likely to be voided and need review before finalization."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log1p,
)

from tallymill.functions.times import DAY, instant, to_micros, micros_between
from tallymill.models.logistic import fit_logistic_regression
from tallymill.operators.skew import prepare_skew_join_lookup
from tallymill.operators.stored_invoices import (
    FINALIZED,
    VOID,
    lines_cents,
    with_parsed_lines,
)


def score_void_risk(
    invoices: DataFrame, tenants: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the `void_probability` of each invoice from `cutoff` on, training on earlier ones.

    Features cover the invoice's amounts and lines, and its tenant's tenure, size and void history.
    """
    is_historical = col("period_start") < instant(cutoff)
    is_void = col("status") == VOID
    settled_invoices = invoices.where(
        is_historical & col("status").isin(FINALIZED, VOID)
    )
    void_history = settled_invoices.groupBy("tenant_id").agg(
        count_if(is_void).alias("voided"), count("*").alias("settled")
    )
    tenant_attributes = tenants.select(
        col("id").alias("tenant_id"), "seats", col("created_at").alias("signed_up_at")
    )
    # Combine the lookups so invoices are joined only once, letting Spark split a skewed tenant.
    tenant_features = prepare_skew_join_lookup(
        tenant_attributes.join(void_history, "tenant_id", "full")
    )

    def enrich_invoices(df: DataFrame) -> DataFrame:
        summarized = with_parsed_lines(df).select(
            "id",
            "tenant_id",
            "period_start",
            "total_cents",
            "status",
            lines_cents().alias("lines_cents"),
            coalesce(array_size("lines"), lit(0)).alias("line_count"),
        )
        return summarized.join(tenant_features, "tenant_id", "left").fillna(
            0, ["voided", "settled", "seats"]
        )

    # Exclude each training invoice from its tenant's void history to avoid target leakage.
    training_data = enrich_invoices(settled_invoices).withColumns(
        {"voided": col("voided") - is_void.cast("int"), "settled": col("settled") - 1}
    )
    probability = fit_logistic_regression(
        training_data, is_void, _build_features(), penalty=0.005
    )
    return enrich_invoices(invoices.where(~is_historical)).select(
        "id", "tenant_id", probability.alias("void_probability")
    )


def _build_features() -> dict[str, Column]:
    total = col("total_cents").cast("double")
    tenure_days = micros_between("signed_up_at", "period_start") / to_micros(DAY)
    return {
        "amount": log1p(F.abs(total)),
        "is_credit": total < 0,
        "is_empty": total == 0,
        "lines": log1p("line_count"),
        "is_misshapen": isnull("lines_cents"),
        "was_edited": coalesce(col("lines_cents") != col("total_cents"), lit(False)),
        "is_unknown_tenant": isnull("signed_up_at"),
        "is_first_month": coalesce(tenure_days <= 0, lit(False)),
        "newness": coalesce(exp(-F.abs(tenure_days) / 60), lit(0.0)),
        "seats": log1p(greatest("seats", lit(0))),
        "void_record": col("voided") / (col("settled") + 3),
    }

"""Validate batches of imported rows against the tenant and plan table constraints.

Rows are processed in order of `received_at`, then `seq`. Each gets its column defaults and a
`reason`, which is null if the row is accepted. Rejected rows are ignored when checking for
duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallymill.functions.columns import with_columns_no_pushdown
from tallymill.functions.json_values import is_single_json_value
from tallymill.operators.decoding import filter_valid
from tallymill.operators.skew import first_per_key
from tallymill.schemas import PLAN_KEY
from tallymill.scratch import materialize

DEFAULT_SEATS = 1


def validate_imports(
    tenant_imports: DataFrame,
    plan_imports: DataFrame,
    tenants: DataFrame,
    plans: DataFrame,
    is_tenant_storable: Column | bool = True,
    is_plan_storable: Column | bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Validate imported tenants and plans. A plan may reference a tenant accepted in this batch.

    `is_tenant_storable` and `is_plan_storable` check that the target table can store a row's key.
    """
    validated_tenants = materialize(
        validate_tenants(tenant_imports, tenants, is_tenant_storable)
    )
    tenant_ids = tenants.select("id").union(
        filter_valid(validated_tenants).select("id")
    )
    return validated_tenants, validate_plans(
        plan_imports, plans, tenant_ids, is_plan_storable
    )


def validate_tenants(
    tenant_imports: DataFrame, tenants: DataFrame, is_storable: Column | bool = True
) -> DataFrame:
    """Flag invalid tenants with the reason 'null_column', 'unstorable_key' or 'duplicate_key'."""
    has_null = isnull("id") | isnull("name")
    validated = tenant_imports.withColumns(
        {
            "seats": coalesce("seats", lit(DEFAULT_SEATS)),
            "created_at": coalesce("created_at", "received_at"),
            "reason": when(has_null, "null_column").when(
                ~lit(is_storable), "unstorable_key"
            ),
        }
    )
    return _reject_duplicate_keys(validated, tenants, ["id"])


def validate_plans(
    plan_imports: DataFrame,
    plans: DataFrame,
    tenants: DataFrame,
    is_storable: Column | bool = True,
) -> DataFrame:
    """Flag invalid plans with the same reasons as tenants, plus 'invalid_json' and 'orphan_plan'.

    Any single JSON value is accepted as a config; its pricing fields are not validated here.
    """
    has_null = isnull("tenant_id") | isnull("event_type") | isnull("config")
    format_checked = with_columns_no_pushdown(
        plan_imports.withColumn(
            "effective_at", coalesce("effective_at", "received_at")
        ),
        reason=when(has_null, "null_column")
        .when(~lit(is_storable), "unstorable_key")
        .when(~is_single_json_value(col("config")), "invalid_json"),
    )
    tenant_lookup = tenants.select(
        col("id").alias("tenant_id"), lit(True).alias("has_owner")
    )
    validated = format_checked.join(tenant_lookup, "tenant_id", "left").withColumn(
        "reason", coalesce("reason", when(isnull("has_owner"), "orphan_plan"))
    )
    return _reject_duplicate_keys(
        materialize(validated.drop("has_owner")), plans, PLAN_KEY
    )


def _reject_duplicate_keys(
    validated: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    accepted = (
        first_per_key(filter_valid(validated), key_cols, ["received_at", "seq"])
        .join(existing.select(*key_cols), list(key_cols), "left_anti")
        .select("seq", lit(True).alias("admitted"))
    )
    reason = coalesce("reason", when(isnull("admitted"), "duplicate_key"))
    return (
        validated.join(accepted, "seq", "left")
        .withColumn("reason", reason)
        .drop("admitted")
    )

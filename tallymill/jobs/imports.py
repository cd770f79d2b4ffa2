"""Job that imports new tenants and plan versions."""

from pyspark.sql import SparkSession

from tallymill.operators.decoding import set_aside, filter_valid
from tallymill.operators.imports import validate_imports
from tallymill.schemas import PLAN_IMPORTS, TENANT_IMPORTS
from tallymill.scratch import materialize
from tallymill.sources import layouts
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import Location, open_table


def import_accounts(
    spark: SparkSession,
    tenant_imports: str,
    plan_imports: str,
    tenants: Location,
    plans: Location,
    quarantine: str,
) -> None:
    """Append incoming tenants and plans that satisfy key uniqueness and referential integrity.

    Existing rows are never modified. Rejected rows are written to `tenants` and `plans` under
    `quarantine` with a rejection reason. Accepted rows store their source `seq` as `import_seq`,
    so a rerun recognizes them and does not report them as duplicates.
    """
    tenant_table = open_table(spark, tenants, layouts.IMPORTED_TENANTS)
    plan_table = open_table(spark, plans, layouts.IMPORTED_PLANS)
    tenant_table.create()
    plan_table.create()
    validated_tenants, validated_plans = validate_imports(
        spark.read.schema(TENANT_IMPORTS).parquet(tenant_imports),
        spark.read.schema(PLAN_IMPORTS).parquet(plan_imports),
        tenant_table.read(),
        plan_table.read(),
        tenant_table.can_hold(),
        plan_table.can_hold(),
    )
    tenant_quarantine = FolderTable(
        spark, f"{quarantine}/tenants", layouts.REJECTED_TENANTS
    )
    plan_quarantine = FolderTable(spark, f"{quarantine}/plans", layouts.REJECTED_PLANS)

    # Write tenants first so that an interrupted run leaves no orphaned plans.
    for validated, table, quarantine_table in [
        (validated_tenants, tenant_table, tenant_quarantine),
        (materialize(validated_plans), plan_table, plan_quarantine),
    ]:
        existing = table.read().withColumnRenamed("import_seq", "seq")
        join_keys = ["seq", *table.layout.key]
        quarantine_table.insert_missing(
            set_aside(validated).join(existing, join_keys, "left_anti")
        )
        table.append(filter_valid(validated).withColumnRenamed("seq", "import_seq"))

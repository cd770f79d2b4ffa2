"""Helpers for opening and reading tables by location."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tallymill import schemas
from tallymill.functions.times import Period
from tallymill.session import get_connector_options
from tallymill.sources import layouts
from tallymill.sources.database_table import Database, DatabaseTable
from tallymill.sources.files import repartition_small_scan
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.layouts import TableLayout

# A path on any Hadoop file system, a JDBC URL, or a database with its connection settings.
Location = str | Database


def open_table(
    spark: SparkSession, location: Location, layout: TableLayout
) -> FolderTable | DatabaseTable:
    """Open a directory-backed or database table. Both share the same read and write interface."""
    if isinstance(location, Database):
        return DatabaseTable(spark, location, layout)
    if location.startswith("jdbc:"):
        database = Database(location, get_connector_options(spark, "database"))
        return DatabaseTable(spark, database, layout)
    return FolderTable(spark, location, layout)


def read_plans(spark: SparkSession, location: Location) -> DataFrame:
    """Read the pricing plans, repartitioning small files so configs are parsed in parallel."""
    table = open_table(spark, location, layouts.PLANS)
    plans_df = table.read()
    return (
        repartition_small_scan(plans_df, table.location)
        if isinstance(table, FolderTable)
        else plans_df
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_database(location: Location) -> bool:
    return isinstance(location, Database) or location.startswith("jdbc:")


def get_table_location(base_location: Location, name: str) -> Location:
    """Return the location of the named table in a data directory or database."""
    return (
        base_location
        if is_database(base_location)
        else get_table_path(base_location, name)
    )


def read_table(
    spark: SparkSession,
    base_location: Location,
    name: str,
    period: Period | None = None,
) -> DataFrame:
    """Read a table from a data directory or database, using its declared schema.

    `period` prunes partitions but is not an exact row filter.
    """
    schema = schemas.TABLES[name]
    layout = replace(
        layouts.STORED_LAYOUTS.get(name, TableLayout(name, schema)), schema=schema
    )
    return open_table(spark, get_table_location(base_location, name), layout).read(
        period
    )


@dataclass(frozen=True)
class BillingTables:
    """The locations of the three input tables for invoicing."""

    aggregates: Location
    tenants: Location
    plans: Location

    @classmethod
    def at(cls, base_location: Location) -> "BillingTables":
        """Locate the tables by their default names in a single data directory or database."""
        table_layouts = [layouts.AGGREGATES, layouts.TENANTS, layouts.PLANS]
        return cls(
            *[
                get_table_location(base_location, layout.name)
                for layout in table_layouts
            ]
        )

    def read(
        self, spark: SparkSession, period: Period | None = None
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the aggregates, tenants and plans. `period` prunes the aggregates scan."""
        return (
            open_table(spark, self.aggregates, layouts.AGGREGATES).read(period),
            open_table(spark, self.tenants, layouts.TENANTS).read(),
            read_plans(spark, self.plans),
        )

"""Jobs that migrate billing tables from external sources."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tallymill.session import compact_timestamps, run_concurrently
from tallymill.sources import layouts
from tallymill.sources.folder_table import FolderTable, create_empty_df
from tallymill.sources.layouts import TableLayout
from tallymill.sources.tables import Location, is_database, read_table, get_table_path


def copy_tables(
    spark: SparkSession,
    source: Location,
    target: str,
    tables: Sequence[str] = tuple(layouts.STORED_LAYOUTS),
) -> None:
    """Copy tables from a database or plain file exports into a data folder that jobs can update.

    Rows whose key already exists in the target are unchanged, so a copy can be resumed. Exports
    are copied concurrently; database tables are copied sequentially to respect connection limits.
    """
    copy_tasks = [
        partial(
            copy_table,
            spark,
            source,
            get_table_path(target, name),
            layouts.STORED_LAYOUTS[name],
        )
        for name in dict.fromkeys(tables)
    ]
    with compact_timestamps(spark):
        run_concurrently(
            spark,
            copy_tasks,
            at_once=1 if is_database(source) else len(layouts.STORED_LAYOUTS),
        )


def copy_table(
    spark: SparkSession, source: Location, location: str, layout: TableLayout
) -> FolderTable:
    """Copy the table named by `layout`. Columns populated only by jobs are initialized to null."""
    table = FolderTable(spark, location, layout)
    source_df = read_table(spark, source, layout.name)
    table.insert_missing(
        create_empty_df(spark, layout.schema).unionByName(
            source_df, allowMissingColumns=True
        )
    )
    return table

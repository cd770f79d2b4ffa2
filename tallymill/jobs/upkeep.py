"""Compaction and retention helpers for folder tables and checkpoints."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.sources import layouts
from tallymill.sources.folder_table import FolderTable, list_obsolete_folders
from tallymill.streaming.micro_batches import obsolete_state


def fold_totals(spark: SparkSession, aggregates: str) -> None:
    """Compact a stopped stream's recent totals into the partitions so direct readers see them."""
    FolderTable(spark, aggregates, layouts.AGGREGATES).fold()


def list_obsolete(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """List obsolete paths under the given folder tables and streaming checkpoints.

    A job only deletes files created by its own run. Files left by earlier runs are listed here
    so that a retention job can delete them once any readers still using them have finished.
    """
    return [
        path
        for location in locations
        for path in (
            *list_obsolete_folders(spark, location),
            *obsolete_state(spark, location),
        )
    ]

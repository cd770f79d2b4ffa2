"""Stream the event log to a folder, resuming from a previous reader's offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.log_records import advance_positions, unread_records
from tallymill.schemas import LOG_POSITIONS
from tallymill.sources.event_log import LogLocation
from tallymill.sources.files import write_once
from tallymill.sources.folder_table import FolderTable, create_empty_df
from tallymill.sources.layouts import TableLayout
from tallymill.streaming.log_steps import start_log_steps
from tallymill.streaming.micro_batches import Step

# Upserts operate on table partitions, so all offsets go into a single `version=latest` partition.
POSITIONS = TableLayout(
    "log_positions",
    f"{LOG_POSITIONS}, version string",
    ["log_partition"],
    split_by=["version"],
)


def read_positions(spark: SparkSession, location: str) -> DataFrame:
    return FolderTable(spark, location, POSITIONS).read().drop("version")


def start_log_reader(
    spark: SparkSession,
    log: LogLocation,
    delivered: str,
    reached: str,
    checkpoint: str,
    *,
    start_from: str | None = None,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each committed record to `delivered` exactly once and store the offsets in `reached`.

    A new checkpoint starts from the offsets in `start_from`, which may be a previous reader's
    `reached`. Partitions without an offset are read from the beginning. An existing checkpoint
    resumes where it left off.
    """
    saved_positions = (
        read_positions(spark, start_from)
        if start_from
        else create_empty_df(spark, LOG_POSITIONS)
    )
    write_once(saved_positions, f"{checkpoint}/start")
    start_positions = spark.read.schema(LOG_POSITIONS).parquet(f"{checkpoint}/start")
    positions_table = FolderTable(spark, reached, POSITIONS)

    def process_batch(batch: DataFrame, step: Step) -> None:
        step.append(unread_records(batch, start_positions), delivered)
        new_positions = step.carry(
            advance_positions(start_positions.union(step.carried(LOG_POSITIONS)), batch)
        )
        positions_table.amend(
            new_positions.withColumn("version", lit("latest")), settled=lit(False)
        )

    return start_log_steps(
        spark, [log], process_batch, checkpoint, interval, [delivered, reached]
    )

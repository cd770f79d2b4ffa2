"""Named queries on submissions and the event log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, map_keys

from tallymill.analytics import ingest_quality
from tallymill.operators.decoding import (
    USAGE_COLUMNS,
    decode_events,
    decode_submissions,
)
from tallymill.plans.data_folder import DataFolder
from tallymill.schemas import EVENT_LOG, SUBMISSION_ARRIVAL_ORDER
from tallymill.scratch import new_scratch_path
from tallymill.sources import layouts
from tallymill.sources.folder_table import FolderTable
from tallymill.streaming.log_reader import start_log_reader

_PUBLISHED_COLUMNS = [
    "seq",
    "record_key",
    "event_id",
    "event_type",
    "quantity",
    "occurred_at",
]


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each request body into a typed event with defaults, flagging decode failures."""
    events = decode_submissions(DataFolder(spark, data_dir).read("submissions"))
    tag_count = array_size(map_keys("metadata")).alias("tag_count")
    return events.select("seq", "decoded", *USAGE_COLUMNS, tag_count)


def default_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions billed with a default quantity (0) or event time (their arrival time)."""
    return ingest_quality.find_submissions_with_defaults(
        DataFolder(spark, data_dir).read("submissions")
    )


def double_metered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in the log and the excess usage they cause."""
    return ingest_quality.find_duplicate_events(
        DataFolder(spark, data_dir).logged_events()
    )

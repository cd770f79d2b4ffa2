"""Partition labels at month, day or hour granularity: 2024-01, 2024-01-18 or 2024-01-18T09."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, left, length, lit, lpad, when

from tallymill.functions.times import Period, utc_date, utc_hour

SLICE_COL = "time_slice"

# Each finer granularity adds three characters to its parent's label.
_LABEL_STEP_CHARS = 3
_GRANULARITIES = ["month", "day", "hour"]


def slice_label(
    time_col: str,
    initial_granularity: str,
    prefix: Column,
    split_partitions: Collection[str],
) -> Column:
    """Return the label of the coarsest slice containing `time_col` that has not been split.

    `prefix` is the row's partition path up to the label.
    """
    day = utc_date(time_col).cast("string")
    month = left(day, length(day) - _LABEL_STEP_CHARS)
    coarser_labels = {"month": [day, month], "day": [day]}[initial_granularity]
    if not split_partitions:
        return coarser_labels[-1]
    label = concat(day, lit("T"), lpad(utc_hour(time_col).cast("string"), 2, "0"))
    for candidate in coarser_labels:
        label = when(
            concat(prefix, candidate).isin(*split_partitions), label
        ).otherwise(candidate)
    return label


def get_slice_granularity(folder: str) -> str:
    """Return the granularity of a partition path: 'month', 'day' or 'hour'."""
    label = folder.rsplit("=", 1)[-1]
    return _GRANULARITIES[label[1:].count("-") + label.count("T") - 1]


def enclosing_folders(folder: str) -> list[str]:
    """Return the coarser partitions that contain `folder`. If it exists, they have been split."""
    depth = _GRANULARITIES.index(get_slice_granularity(folder))
    return [
        folder[: -_LABEL_STEP_CHARS * levels_up] for levels_up in range(1, depth + 1)
    ]


def is_month_slice() -> Column:
    return length(SLICE_COL) == len("2024-01")


def may_overlap(period: Period) -> Column:
    """Return a partition filter for the slices that may overlap `period`.

    Labels are ISO timestamp prefixes, so they compare as strings. Unpartitioned files have no
    label and always match.
    """
    label = col(SLICE_COL)
    lower_bound = lit(period.start.isoformat())
    upper_bound = lit((period.end - timedelta(microseconds=1)).isoformat())
    return label.isNull() | label.between(left(lower_bound, length(label)), upper_bound)

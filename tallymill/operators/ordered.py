"""Distributed prefix scans (running aggregates) over groups that are too large for one task.

A plain window function puts each group into a single partition. The event-time clock spans all
events, and one tenant may account for a third of a table, so rows are instead range-partitioned
into equal-sized blocks. Each block is scanned independently, then merged with offsets computed
from the other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tallymill.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_no_pushdown,
)
from tallymill.functions.json_values import TIMESTAMP_OPTIONS
from tallymill.scratch import materialize

_KEY_COL = "_key"
_BLOCK_COL = "_block"
_MIN_BLOCK_ROWS = 10_000
_SAMPLES_PER_BLOCK = 100
_ID_RANGE_BITS = 44
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """An aggregate computed over an in-block `rows` frame and a `blocks` frame, then merged."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    rows: tuple[int, int]
    blocks: tuple[int, int]
    merge: Callable[[Column, Column], Column]


def _null_safe_add(carried: Column, own: Column) -> Column:
    return coalesce(carried + own, own, carried)


def running_sum(value: ColumnOrName) -> Measure:
    """Return a measure for the sum up to and including the current row, in the type of `value`."""
    return Measure(
        as_column(value), F.sum, _RUNNING_FRAME, _PRECEDING_FRAME, _null_safe_add
    )


def group_sum(value: ColumnOrName) -> Measure:
    """Return a measure for the sum over the row's entire group, in the type of `value`."""
    return Measure(
        as_column(value), F.sum, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, coalesce
    )


def preceding_max(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum over all preceding rows; null for the first row."""
    return Measure(
        as_column(value), F.max, _PRECEDING_FRAME, _PRECEDING_FRAME, greatest
    )


def position() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1).cast("bigint"))


def prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over each group sorted by `order_cols` ascending.

    `group_cols` must not be null, and `order_cols` must have no ties within a group. Empty
    `group_cols` scans the whole table. The input is read twice, once to sample its keys and once
    for the single shuffle, so `materialize` it if it is expensive to compute.
    """
    sort_key = struct(
        *group_cols,
        *[as_column(col).alias(f"_{n}") for n, col in enumerate(order_cols)],
    )
    keyed = df.withColumn(_KEY_COL, sort_key)
    boundaries, boundary_group_hashes = _sample_block_boundaries(
        keyed.select(_KEY_COL), group_cols
    )
    block_count = len(boundary_group_hashes) + 1
    blocks = _with_block_id(keyed, boundaries, block_count).repartitionById(
        block_count, _BLOCK_COL
    )
    # Prevent pushdown past this point so the scan and the block aggregates reuse one exchange.
    blocks = with_columns_no_pushdown(
        blocks, **{name: name for name in blocks.columns if name != _BLOCK_COL}
    )

    types = dict(
        df.select(*[m.value.alias(name) for name, m in measures.items()]).dtypes
    )
    # The leading hash lets the sort distinguish groups without string comparisons.
    block_window = Window.partitionBy(
        F.hash(*group_cols, _BLOCK_COL), *group_cols, _BLOCK_COL
    ).orderBy(*order_cols)
    scanned = blocks.withColumns(
        {
            name: m.aggregate(m.value)
            .over(block_window.rowsBetween(*m.rows))
            .cast(types[name])
            for name, m in measures.items()
        }
    )

    boundary_group_rows = blocks.where(
        _group_hash(sort_key, group_cols).isin(set(boundary_group_hashes))
    )
    # Only a block's first and last groups can span blocks, so this has at most two rows per block.
    offsets = broadcast(
        _compute_block_offsets(boundary_group_rows, group_cols, measures)
    )
    merged_cols = {
        name: m.merge(F.col(f"_carried_{name}").cast(types[name]), F.col(name)).cast(
            types[name]
        )
        for name, m in measures.items()
    }
    joined = scanned.join(offsets, [*group_cols, _BLOCK_COL], "left")
    return joined.withColumns(merged_cols).select(*df.columns, *measures)


def _sample_block_boundaries(
    keys: DataFrame, group_cols: Sequence[str]
) -> tuple[Column, list[int]]:
    """Return the sorted keys that start each new block, and the group hash of each of those keys.

    The boundaries are the quantiles of a sample. They are returned as a literal, so block
    assignment is deterministic across passes and when tasks are recomputed after executor loss.
    """

    def parse_boundaries(json_col: Column) -> Column:
        return sort_array(
            from_json(
                json_col, ArrayType(keys.schema[_KEY_COL].dataType), TIMESTAMP_OPTIONS
            )
        )

    # The initial sample is dense enough for the minimum block size and estimates the table size.
    fraction = _SAMPLES_PER_BLOCK / _MIN_BLOCK_ROWS
    sample = materialize(keys.sample(fraction, seed=0))
    conf = keys.sparkSession.conf
    sample_size = sample.count()
    block_count = int(conf.get("spark.sql.shuffle.partitions"))
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        block_count = min(block_count, sample_size // _SAMPLES_PER_BLOCK)
    elif sample_size < _SAMPLES_PER_BLOCK * block_count:
        sample, sample_size = keys, keys.count()
    block_count = max(2, min(block_count, sample_size))

    target_size = _SAMPLES_PER_BLOCK * block_count
    subsample = sample.sample(target_size / max(sample_size, target_size), seed=1)
    sorted_keys = subsample.agg(sort_array(collect_list(_KEY_COL)).alias("keys"))
    quantiles = transform(
        sequence(lit(1), lit(block_count - 1)),
        lambda block_id: get(
            "keys", (block_id / block_count * size("keys")).cast("int")
        ),
    )
    serialized = sorted_keys.select(to_json(quantiles, TIMESTAMP_OPTIONS).alias("text"))
    hashes = transform(
        parse_boundaries(F.col("text")),
        lambda boundary: _group_hash(boundary, group_cols),
    )
    boundaries_json, boundary_group_hashes = serialized.select("text", hashes).first()
    return parse_boundaries(lit(boundaries_json)), boundary_group_hashes


def _group_hash(sort_key: Column, group_cols: Sequence[str]) -> Column:
    return F.hash(lit(0), *[sort_key[name] for name in group_cols])


def _with_block_id(keyed: DataFrame, boundaries: Column, block_count: int) -> DataFrame:
    """Replace the key with its block id: the count of boundaries <= the key, by binary search."""
    block_id = F.col(_BLOCK_COL)
    df = keyed.withColumn(_BLOCK_COL, lit(0))
    for power in reversed(range((block_count - 1).bit_length())):
        candidate_id = block_id + 2**power
        reaches_boundary = F.col(_KEY_COL) >= get(boundaries, candidate_id - 1)
        df = df.withColumn(
            _BLOCK_COL, when(reaches_boundary, candidate_id).otherwise(block_id)
        )
    return df.drop(_KEY_COL)


def _compute_block_offsets(
    blocks: DataFrame, group_cols: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Compute each measure's cross-block aggregate per group and block.

    Without group columns Spark warns of an unpartitioned window, but it has only one row per block.
    """
    block_aggregates = blocks.groupBy(*group_cols, _BLOCK_COL).agg(
        *[m.aggregate(m.value).alias(name) for name, m in measures.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_BLOCK_COL)
    offset_cols = [
        m.aggregate(name)
        .over(group_window.rowsBetween(*m.blocks))
        .alias(f"_carried_{name}")
        for name, m in measures.items()
    ]
    return block_aggregates.select(*group_cols, _BLOCK_COL, *offset_cols)


def assign_unused_ids(
    df: DataFrame, existing: DataFrame, order_cols: Sequence[ColumnOrName]
) -> tuple[DataFrame, range]:
    """Return `df` with consecutive `id`s not present in `existing`, and the assigned id range.

    Ids continue from the maximum existing id. If that would overflow 64 bits, they are allocated
    from the first unused range of 2^44 ids.
    """
    df = materialize(df)
    row_count = df.count()
    id_offset = existing.agg(F.max("id")).first()[0] or 0
    if id_offset + row_count >= 2**63 - 1:
        used_ranges = existing.select(shiftright("id", _ID_RANGE_BITS))
        unused_ranges = df.sparkSession.range(2 ** (63 - _ID_RANGE_BITS)).subtract(
            used_ranges
        )
        id_offset = unused_ranges.agg(F.min("id")).first()[0] << _ID_RANGE_BITS
    numbered = prefix_scan(df, [], order_cols, id=position()).withColumn(
        "id", F.col("id") + id_offset
    )
    return numbered, range(id_offset + 1, id_offset + 1 + row_count)

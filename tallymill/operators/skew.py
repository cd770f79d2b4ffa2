"""Join and top-N helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallymill.functions.columns import ColumnOrName

_CELL_BITS = 21


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Prepare the lookup side (few rows per key) of a join whose other side may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffles. A side that was just grouped by the join key would reuse that partitioning
    and disable skew handling. Spark still broadcasts the lookup if its measured size is small.
    """
    return df.hint("rebalance")


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    For `n` up to 1,000 Spark applies the limit before the shuffle, so a hot key shuffles only
    `n` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    )
    return ranked.where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the first row by `order_cols`."""
    return top_n_per_key(df, key_cols, order_cols, 1, "_rank").drop("_rank")


def bloom_prefilter(
    df: DataFrame, lookup_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in `lookup_keys`, plus some false positives, without shuffling `df`.

    A Bloom filter of the lookup keys is broadcast as one row per non-empty 64-bit word. Its size
    is fixed at 2^21 words, which gives a false positive rate of 1 in 70 for ten million keys.
    """
    key_hash = xxhash64(*key_cols)
    word_index = shiftrightunsigned(key_hash, 64 - _CELL_BITS)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")

"""Join each document's words or n-grams to a lookup table of any size with a small shuffle.

Word frequencies are heavily skewed: a few keys account for most lookups, and most longer n-grams
have no match. A bounded number of the table's most frequent keys are therefore broadcast and looked
up map-side. A fixed-size Bloom filter then drops most keys that are not in the table, and the
remaining keys are shuffle-joined to the rest of it. Sums are exact even if the filter saturates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    log2,
    monotonically_increasing_id,
    shiftrightunsigned,
    zeroifnull,
)

from tallymill.llm.batches import map_column_batches
from tallymill.llm.frames import materialize
from tallymill.llm.ragged import RaggedArray

MAX_BROADCAST_KEYS = 1_000_000

# The filter has 2^20 64-bit cells. A key's high bits select a cell and its low bits select three
# bits within that cell.
_CELL_SHIFT = 44
_BIT_SHIFTS = (0, 6, 12)

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, Sequence[RaggedArray]]]


@dataclass(frozen=True)
class BloomFilter:
    """An 8 MB Bloom filter for uniformly distributed 64-bit keys."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Build a filter from the `key` column, collecting one row per non-empty cell."""
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        cell_index = shiftrightunsigned("key", _CELL_SHIFT)
        indices, bitmasks = (
            table.groupBy(cell_index).agg(bit_or(expr(bitmask_sql))).toArrow().columns
        )
        cells = np.zeros(2 ** (64 - _CELL_SHIFT), np.int64)
        cells[indices.to_numpy()] = bitmasks.to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[keys.view(np.uint64) >> _CELL_SHIFT]
        present = 1
        for shift in _BIT_SHIFTS:
            present = present & cells >> (keys >> shift & 63)
        return present.astype(bool)


def find_frequency_threshold(table: DataFrame, max_rows: int) -> float:
    """Use a log-scale histogram to find a `frequency` that at most `max_rows` rows exceed."""
    bucket_index = ceil(log2("frequency") * 16).alias("step")
    cumulative_count = 0
    for bucket in sorted(table.groupBy(bucket_index).count().collect(), reverse=True):
        cumulative_count += bucket["count"]
        if cumulative_count > max_rows:
            return 2 ** (bucket["step"] / 16)
    return 0.0


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_matches` and `weight`, the total weight of its keys.

    `extract_keys` returns a batch's token counts and keys, in one or more lists per text. `table`
    is a materialized table of (`key`, `weight`, `frequency`) with unique keys and positive
    frequencies.
    """
    is_frequent = col("frequency") > find_frequency_threshold(table, max_broadcast_keys)
    rare_entries = table.where(~is_frequent)
    keys, weights = table.where(is_frequent).select("key", "weight").toArrow().columns
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(keys.to_numpy()), weights.to_numpy(), BloomFilter.of(rare_entries))
    )

    def compute_partial_sums(texts: pa.Array) -> tuple:
        frequent_keys, frequent_weights, rare_key_filter = broadcast_lookup.value
        n_tokens, key_lists = extract_keys(texts)
        n_matches = np.zeros(len(texts), np.int64)
        weight_sums = np.zeros(len(texts))
        unresolved_keys = []
        for lookup_keys in key_lists:
            indices = frequent_keys.get_indexer(lookup_keys.values)
            matched_indices = RaggedArray(indices, lookup_keys.offsets).where(
                indices >= 0
            )
            n_matches += matched_indices.lengths
            weight_sums += RaggedArray(
                frequent_weights[matched_indices.values], matched_indices.offsets
            ).sums()
            unmatched_keys = lookup_keys.where(indices < 0)
            unresolved_keys.append(
                unmatched_keys.where(rare_key_filter.may_hold(unmatched_keys.values))
            )
        return (
            n_tokens,
            n_matches,
            weight_sums,
            RaggedArray.joined(unresolved_keys).to_lists(),
        )

    output_schema = (
        "n_tokens long, n_matches long, weight double, open_keys array<long>"
    )
    partial_sums = map_column_batches(docs, "text", compute_partial_sums, output_schema)
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()), "partial-sums"
    )
    rare_key_sums = (
        partial_sums.select("row", explode("open_keys").alias("key"))
        .join(rare_entries, "key")
        .groupBy("row")
        .agg(count("*").alias("more_matches"), F.sum("weight").alias("more_weight"))
    )
    return (
        partial_sums.join(rare_key_sums, "row", "left")
        .withColumn("n_matches", col("n_matches") + zeroifnull("more_matches"))
        .withColumn("weight", col("weight") + zeroifnull("more_weight"))
        .drop("row", "open_keys", "more_matches", "more_weight")
    )

"""Helpers for running NumPy and Arrow code on executors in batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.scratch import new_scratch_path
from tallymill.sources.files import HadoopFileSystem

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 * 2**20

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    fs = HadoopFileSystem(spark, zip_path)
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    fs.discard_at_exit(zip_path)
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def map_column_batches(
    df: DataFrame, input_column: str, batch_fn: BatchFunction, output_ddl: str
) -> DataFrame:
    """Replace `input_column` with the `output_ddl` columns that `batch_fn` computes for each row."""
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_fields = [
        field
        for field in df.schema
        if field.name not in (input_column, *added_schema.names)
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, input_column):
            computed = _cast_arrays(batch_fn(batch[input_column]), added_types)
            yield pa.record_batch(
                batch.select(passthrough_names).columns + computed,
                passthrough_names + added_schema.names,
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + added_schema.fields)
    )


def aggregate_batches(
    df: DataFrame, input_column: str, batch_fn: BatchFunction, output_ddl: str
) -> DataFrame:
    """Aggregate each batch of `input_column` into any number of rows with schema `output_ddl`.

    Uses larger batches, since aggregating more text at once leaves fewer rows to combine.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, input_column, 4 * BATCH_BYTES):
            yield pa.record_batch(
                _cast_arrays(batch_fn(batch[input_column]), schema.types), schema=schema
            )

    ship_package(df.sparkSession)
    return df.select(input_column).mapInArrow(process_batches, output_ddl)


def _cast_arrays(columns: Sequence, types: Sequence[pa.DataType]) -> list[pa.Array]:
    return [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, types, strict=True)
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], input_column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose `input_column` exceeds `limit` bytes by at most the last row."""
    for batch in batches:
        column = batch[input_column]
        if pa.types.is_list(column.type):
            row_bytes = (
                column.value_lengths().fill_null(0).to_numpy().astype(np.int64) * 8
            )
        else:
            row_bytes = pc.binary_length(column).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(row_bytes) - row_bytes) // limit
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)
    # Workers are reused and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()

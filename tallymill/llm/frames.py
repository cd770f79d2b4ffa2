"""DataFrame helpers shared by the text operators: materialization, row keys and lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, xxhash64

from tallymill.functions.columns import make_struct
from tallymill.scratch import new_scratch_path
from tallymill.session import temporary_setting
from tallymill.sources.files import HadoopFileSystem

BROADCAST_ROWS = 200_000
BROADCAST_FILE_BYTES = 8 * 2**20

# Sending an Arrow batch to Python holds several copies of it, all outside the executor heap.
ARROW_BATCH_BYTES = 8 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    The table survives executor loss, keeps generated row ids stable and supports column pruning.
    It is deleted when the application exits.
    """
    return _materialize_with_size(df, label)[0]


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as the right side of a join, with a broadcast hint if it is small enough.

    A larger table gets its own shuffle, so adaptive query execution can split skewed partitions.
    """
    table, size_bytes = _materialize_with_size(df, label)
    is_small = size_bytes <= BROADCAST_FILE_BYTES and table.count() <= BROADCAST_ROWS
    return broadcast(table) if is_small else table


def _materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    batch_bytes = spark.conf.get(_ARROW_BATCH_SETTING, None) or str(ARROW_BATCH_BYTES)
    with temporary_setting(spark, _ARROW_BATCH_SETTING, batch_bytes):
        df.write.parquet(path, compression="zstd")
    fs = HadoopFileSystem(spark, path)
    fs.discard_at_exit(path)
    return spark.read.schema(df.schema).parquet(path), fs.size(path)


def row_key(*hash_columns: str) -> Column:
    """Build a `row_key` struct from `doc_id` and a hash of the columns that determine its result.

    Use it as the join key to match results back to documents, even with null or duplicate ids.
    """
    return make_struct(doc_id="doc_id", digest=xxhash64(*hash_columns)).alias("row_key")


def nest_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Select `key` and nest each row in a `doc` struct to avoid column name collisions in joins."""
    return docs.select(key, struct("*").alias("doc"))


def unnest_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Flatten `doc`. A non-null `text` replaces its text and updates `n_chars`, if present."""
    if text is None:
        return df.select("doc.*")
    doc_schema = df.schema["doc"].dataType
    doc = col("doc").withField("text", coalesce("new_text", "doc.text"))
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField("n_chars", coalesce(length, "doc.n_chars"))
    return (
        df.select("doc", text.alias("new_text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )

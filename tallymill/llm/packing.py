"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

A document's global token offset is a prefix sum computed in two passes. The first tokenizes and
materializes each document's offset within its partition. The second adds the token count of all
earlier partitions. Neither text nor ids are shuffled, and only the last sequence can need padding.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from tallymill.functions.columns import make_struct, bind_once, integer_divide
from tallymill.llm.batches import map_column_batches
from tallymill.llm.frames import materialize
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.segments import ID_DTYPE
from tallymill.llm.vocabularies import SubwordTokenizer

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Pack (`doc_id`, `text`) rows into sequences, returning one row per document chunk.

    Output columns: `doc_id`; `start`, the chunk's token offset in the document; `length`; `ids`, as
    little-endian uint32; `doc_tokens`; `sequence_id`, zero-based; and `offset` in that sequence.

    Every document ends with `end_id`, so null or empty text yields only that id. Long text spans
    as many sequences as needed. Duplicate rows and rows with a null id are packed like any other.
    Documents are packed in input order; sort or shuffle the input to control it.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        SubwordTokenizer.from_file(tokenizer_file)
    )
    schema = "ids binary, doc_tokens long, part int, tokens_before long"
    tokenized = map_column_batches(
        docs.select("doc_id", "text"),
        "text",
        _PartitionTokenizer(tokenizer_bc, end_id),
        schema,
    )
    tokenized = materialize(tokenized, "token-stream")

    with_offsets = tokenized.join(
        broadcast(_compute_partition_offsets(tokenized)), "part"
    ).withColumn("position", col("part_start") + col("tokens_before"))
    chunks = bind_once(
        col("ids"), lambda ids: _split_at_sequence_boundaries(ids, sequence_length)
    )
    return with_offsets.select("doc_id", "doc_tokens", inline(chunks)).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def build_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the chunks from `pack_documents` into training sequences.

    Output columns: `sequence_id`, `boundaries`, `n_tokens` and `input_ids`. `boundaries` lists
    (`offset`, `length`, `doc_id`, `start`) for building attention masks. A short sequence is
    padded with `pad_id`, unless its length is a power of two.
    """
    boundary_columns = ["offset", "length", "doc_id", "start"]
    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(*boundary_columns))).alias("boundaries"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )

    def pad_batch(packed_ids: pa.Array) -> tuple:
        ids = RaggedArray.of_bytes(packed_ids, ID_DTYPE)
        padded, _ = ids.windows(sequence_length, sequence_length, pad_id)
        sizes = [
            n if n.bit_count() == 1 else sequence_length for n in ids.lengths.tolist()
        ]
        return ids.lengths, [
            row[:size].astype("int32") for row, size in zip(padded, sizes)
        ]

    return map_column_batches(
        sequences, "ids", pad_batch, "n_tokens long, input_ids array<int>"
    )


class _PartitionTokenizer:
    """Tokenizes a partition's batches with a running token offset. Each task gets a fresh copy."""

    def __init__(self, tokenizer_bc: Broadcast[SubwordTokenizer], end_id: int) -> None:
        self._subwords = tokenizer_bc
        self._end_id = end_id
        self._tokens = 0

    def __call__(self, texts: pa.Array) -> tuple:
        ids = self._subwords.value.encode(texts).framed(after=[self._end_id])
        doc_offsets = self._tokens + ids.offsets[:-1]
        self._tokens += len(ids.values)
        return (
            ids.to_bytes(),
            ids.lengths,
            [TaskContext.get().partitionId()] * len(ids),
            doc_offsets,
        )


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the global starting token offset of each first-pass partition."""
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    partition_ids, counts = totals.toArrow().sort_by("part").columns
    offsets = pa.table(
        {
            "part": partition_ids,
            "part_start": pc.subtract(pc.cumulative_sum(counts), counts),
        }
    )
    return tokenized.sparkSession.createDataFrame(offsets)


def _split_at_sequence_boundaries(ids: Column, sequence_length: int) -> Column:
    """Split a document's token ids into one chunk per sequence that it overlaps."""
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    seq_len = lit(sequence_length)

    def build_chunk(sequence_id: Column) -> Column:
        chunk_start = greatest(doc_start, sequence_id * seq_len)
        start = chunk_start - doc_start
        length = least(doc_end, (sequence_id + 1) * seq_len) - chunk_start
        return make_struct(
            start=start,
            length=length,
            ids=substring(
                ids, start * ID_DTYPE.itemsize + 1, length * ID_DTYPE.itemsize
            ),
            sequence_id=sequence_id,
            offset=chunk_start - sequence_id * seq_len,
        )

    sequence_ids = sequence(
        integer_divide(doc_start, seq_len), integer_divide(doc_end - 1, seq_len)
    )
    return transform(sequence_ids, build_chunk)

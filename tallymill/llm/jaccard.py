"""An exact Jaccard similarity self-join of documents, computed as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose gives all pairwise overlaps.
Nearly all of them are far below the threshold for a link, so candidate pairs are pruned first:

1. Identical shingle sets are deduplicated into one row.
2. Rows connected by shared signatures form a candidate group (`neighbourhood`). Links never cross
   candidate groups.
3. Each candidate group is partitioned into size bands, and each band into blocks of bounded size.

Each pair of blocks within a band is a tile, multiplied by a single task. The task drops pairs below
the minimum overlap for their set sizes and emits only link counts and a spanning forest.

A large group of near-duplicates would still produce a quadratic number of tiles. The first pass
therefore compares its blocks against just one block, which connects nearly all rows. The second
pass compares only the remaining rows against all others, since additional links between connected
rows cannot change the components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallymill.llm.batches import map_column_batches, aggregate_batches
from tallymill.llm.frames import (
    nest_documents,
    materialize_lookup,
    materialize,
    unnest_documents,
)
from tallymill.llm.key_tables import (
    MAX_BROADCAST_KEYS,
    BloomFilter,
    find_frequency_threshold,
)
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.shingles import SimilarityConfig
from tallymill.llm.sparse_product import label_connected_components, count_shared_keys
from tallymill.operators.components import connected_components
from tallymill.operators.skew import prepare_skew_join_lookup, first_per_key

BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000

# The two halves of a shingle set's 128-bit digest.
_SET_KEY_COLUMNS = ["set_key", "set_check"]
# Blocking key: only rows that share it are compared.
_GROUP_KEY_COLUMNS = ["neighbourhood", "in_band"]


def find_connected_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (`doc_id`, `n_shingles`, `component_id`) for each row of (integer `doc_id`, `text`).

    `component_id` is the smallest id in the connected component. `count_links` adds `n_links`, the
    number of other rows linked directly to this one, which requires multiplying every tile.

    The similarity threshold is inclusive. Rows with a null id, null text or no words are never
    linked. Rows that share an id are treated as one document: they belong to the same component,
    and duplicate rows link to each other.
    """
    docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("digest"), "text"
    )
    profiles = materialize(
        _compute_shingle_profiles(docs, similarity), "shingle-profiles"
    )
    valid_profiles = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = valid_profiles.groupBy(
        *_SET_KEY_COLUMNS, "n_shingles", "band", "last_band"
    ).agg(
        F.min("doc_id").alias("node"),
        min_by("digest", "doc_id").alias("digest"),
        count("*").alias("copies"),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    candidate_sets = distinct_sets.join(
        _find_candidate_groups(valid_profiles), "set_key"
    )
    rows = _build_matrix_rows(docs, candidate_sets, similarity, block_rows)
    rows = materialize(rows, "incidence").withColumn(
        "block", pmod("set_check", "blocks")
    )
    n_leading_blocks = col("blocks") if count_links else lit(1)
    tile_links = materialize(
        _multiply_tiles(rows.withColumn("leading", n_leading_blocks), similarity),
        "products",
    )
    roots = connected_components(tile_links.select("node", "root"))
    if not (remaining_rows := rows.where(col("block") >= n_leading_blocks)).isEmpty():
        second_pass_links = _multiply_tiles(
            _reassign_rows_largest_component_last(remaining_rows, roots), similarity
        )
        roots = connected_components(
            roots.union(second_pass_links.select("node", "root"))
        )

    set_results = distinct_sets.join(prepare_skew_join_lookup(roots), "node", "left")
    has_id = col("doc_id").isNotNull()
    output_columns = {"component_id": when(has_id, coalesce("root", "node", "doc_id"))}
    if count_links:
        set_results = set_results.join(
            tile_links.groupBy(_SET_KEY_COLUMNS).agg(F.sum("links").alias("links")),
            _SET_KEY_COLUMNS,
            "left",
        )
        n_links = zeroifnull("links") + col("copies") - 1
        output_columns["n_links"] = zeroifnull(when(has_id, n_links))
    doc_results = profiles.join(
        prepare_skew_join_lookup(set_results.drop("n_shingles")),
        _SET_KEY_COLUMNS,
        "left",
    )
    return doc_results.withColumns(output_columns).select(
        "doc_id", "n_shingles", *output_columns
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Ties are broken by the text that sorts first. All rows with a null id are kept.
    """
    duplicates = (
        find_connected_components(docs, similarity)
        .groupBy(col("doc_id").alias("id"))
        .agg(F.min("component_id").alias("component_id"), count("*").alias("n_rows"))
        .where("id != component_id OR n_rows > 1")
        .select("id", (col("id") == col("component_id")).alias("is_repeated"))
    )
    duplicates = materialize_lookup(duplicates, "duplicates")
    nested_docs = nest_documents(docs, col("doc_id").alias("id"))
    unique_docs = unnest_documents(nested_docs.join(duplicates, "id", "left_anti"))
    repeated_ids = duplicates.where("is_repeated")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        unnest_documents(
            first_per_key(nested_docs.join(repeated_ids, "id"), ["id"], ["doc.text"])
        )
    )


def _build_common_shingle_filter(
    docs: DataFrame, similarity: SimilarityConfig
) -> BloomFilter:
    """Build a Bloom filter of the shingles repeated most within batches. It only affects speed."""

    def count_repeated_shingles(texts: pa.Array) -> tuple:
        keys = np.sort(np.concatenate(similarity.sets(texts)))
        return np.unique(keys[1:][keys[1:] == keys[:-1]], return_counts=True)

    counts = aggregate_batches(
        docs, "text", count_repeated_shingles, "key long, frequency long"
    )
    counts = materialize(
        counts.groupBy("key").agg(F.sum("frequency").alias("frequency")), "recurring"
    )
    return BloomFilter.of(
        counts.where(
            col("frequency") > find_frequency_threshold(counts, MAX_BROADCAST_KEYS)
        )
    )


def _compute_shingle_profiles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace `text` with the size, digest, bands and signatures of its shingle set."""
    common_shingle_filter = docs.sparkSession.sparkContext.broadcast(
        _build_common_shingle_filter(docs, similarity)
    )

    def profile_batch(texts: pa.Array) -> tuple:
        shingle_sets = similarity.sets(texts)
        all_shingles = RaggedArray.of_rows(shingle_sets)
        is_rare = RaggedArray(
            ~common_shingle_filter.value.may_hold(all_shingles.values),
            all_shingles.offsets,
        )
        signatures = [
            similarity.signatures(shingles, is_rare[i])
            for i, shingles in enumerate(shingle_sets)
        ]
        digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, shingle_sets)), np.int64
        ).reshape(-1, 2)
        band_bounds = np.array(
            [
                [bands[0], bands[-1]]
                for bands in map(similarity.bands, map(len, shingle_sets))
            ]
        )
        return (
            all_shingles.lengths,
            *digests.T,
            *band_bounds.T,
            RaggedArray.of_rows(signatures).to_lists(),
        )

    output_schema = (
        "n_shingles long, set_key long, set_check long, band int, last_band int, "
        "signatures array<long>"
    )
    return map_column_batches(docs, "text", profile_batch, output_schema)


def _find_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Return (`set_key`, `neighbourhood`) for each set that shares a signature with another set.

    Sets that share a signature are connected to the smallest `set_key` among them, not pairwise.
    """

    def explode_signatures(rows: DataFrame) -> DataFrame:
        return rows.select("set_key", explode("signatures").alias("key"))

    by_signature = explode_signatures(profiles).groupBy("key")
    shared_signatures = by_signature.agg(
        F.min("set_key").alias("least"), F.max("set_key").alias("most")
    )
    shared_signatures = materialize(
        shared_signatures.where("least != most").drop("most"), "shared-signatures"
    )
    signature_filter = profiles.sparkSession.sparkContext.broadcast(
        BloomFilter.of(shared_signatures)
    )

    def filter_signatures(batch: pa.Array) -> list:
        signatures = RaggedArray.of_lists(batch)
        return [
            signatures.where(
                signature_filter.value.may_hold(signatures.values)
            ).to_lists()
        ]

    set_signatures = profiles.select("set_key", "signatures")
    filtered = map_column_batches(
        set_signatures, "signatures", filter_signatures, "signatures array<long>"
    )
    components = connected_components(
        explode_signatures(filtered)
        .join(shared_signatures, "key")
        .select("set_key", "least")
    )
    endpoints = explode(array("node", "root")).alias("set_key")
    return components.select(endpoints, col("root").alias("neighbourhood")).distinct()


def _build_matrix_rows(
    docs: DataFrame,
    candidate_sets: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Return each candidate set with its `shingles`, once per group in which it may have a match.

    `load` is the fraction of a block that the row fills, and `blocks` is its group's block count.
    """
    assignments = candidate_sets.withColumn(
        "in_band", explode(sequence("band", "last_band"))
    ).withColumns(
        {
            "is_guest": col("in_band") != col("band"),
            "load": least(
                greatest(lit(1 / block_rows), col("n_shingles") / BLOCK_SHINGLES),
                lit(1),
            ),
        }
    )
    has_candidate_pairs = (count("*") > 1) & ~bool_and("is_guest")
    groups = assignments.groupBy(_GROUP_KEY_COLUMNS).agg(
        when(has_candidate_pairs, ceil(F.sum("load"))).alias("blocks")
    )
    members = (
        assignments.join(prepare_skew_join_lookup(groups.dropna()), _GROUP_KEY_COLUMNS)
        .groupBy(*_SET_KEY_COLUMNS, col("node").alias("doc_id"), "digest", "copies")
        .agg(
            collect_list(
                struct(*_GROUP_KEY_COLUMNS, "is_guest", "load", "blocks")
            ).alias("seats")
        )
    )
    candidate_docs = docs.join(
        materialize_lookup(members, "members"), ["doc_id", "digest"]
    )

    def extract_shingles(batch: pa.Array) -> list:
        return [RaggedArray.of_rows(similarity.sets(batch)).to_bytes()]

    rows = map_column_batches(
        first_per_key(candidate_docs, _SET_KEY_COLUMNS, ["doc_id"]),
        "text",
        extract_shingles,
        "shingles binary",
    )
    node = col("doc_id").alias("node")
    return rows.select(*_SET_KEY_COLUMNS, node, "copies", "shingles", inline("seats"))


def _reassign_rows_largest_component_last(
    rows: DataFrame, roots: DataFrame
) -> DataFrame:
    """Reassign blocks so that rows outside their group's largest component come first."""
    rows_with_roots = rows.drop("blocks").join(
        prepare_skew_join_lookup(roots), "node", "left"
    )
    rows_with_roots = rows_with_roots.withColumn("root", coalesce("root", "node"))
    n_leading_blocks = ceil(F.sum("load") - F.max("load"))
    groups = (
        rows_with_roots.groupBy(*_GROUP_KEY_COLUMNS, "root")
        .agg(F.sum("load").alias("load"))
        .groupBy(_GROUP_KEY_COLUMNS)
        .agg(
            max_by("root", "load").alias("largest"),
            n_leading_blocks.alias("leading"),
            (n_leading_blocks + ceil(F.max("load"))).alias("blocks"),
        )
        .where("leading > 0")
    )
    trailing_block = col("leading") + pmod("set_key", col("blocks") - col("leading"))
    is_outside_largest = col("root") != col("largest")
    block = when(is_outside_largest, pmod("set_key", "leading")).otherwise(
        trailing_block
    )
    return rows_with_roots.join(
        materialize_lookup(groups, "split-groups"), _GROUP_KEY_COLUMNS
    ).withColumn("block", block)


def _multiply_tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Multiply each of a group's first `leading` blocks by every block in the group."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, similarity)

    block = col("block")
    other_block = col("other")
    n_tiles = when(block < col("leading"), col("blocks")).otherwise(col("leading"))
    tile_columns = {
        "left": least(block, other_block),
        "right": greatest(block, other_block),
        "is_left": block <= other_block,
    }
    return (
        rows.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(tile_columns)
        .select(
            *_GROUP_KEY_COLUMNS,
            *tile_columns,
            *_SET_KEY_COLUMNS,
            "node",
            "copies",
            "is_guest",
            "shingles",
        )
        .groupBy(*_GROUP_KEY_COLUMNS, "left", "right")
        .applyInArrow(
            multiply_tile,
            "set_key long, set_check long, node long, root long, links long",
        )
    )


def _compute_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked row with its link count and smallest connected node within the tile."""
    tile = tile.sort_by("node")
    shingle_sets = RaggedArray.of_bytes(tile["shingles"].combine_chunks(), np.int64)
    nodes, copies, is_secondary_band, is_left = (
        tile[name].to_numpy() for name in ("node", "copies", "is_guest", "is_left")
    )
    is_diagonal = tile["left"][0] == tile["right"][0]
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_diagonal | ~is_left)

    min_overlap = similarity.least_overlap(
        shingle_sets.lengths[left, None], shingle_sets.lengths[right]
    )
    is_linked = (
        count_shared_keys(shingle_sets.take(left), shingle_sets.take(right))
        >= min_overlap
    )
    is_linked &= ~(is_secondary_band[left, None] & is_secondary_band[right])
    rows, columns = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
    src, dst = left[rows], right[columns]

    link_counts = np.bincount(src, copies[dst], len(shingle_sets)) + np.bincount(
        dst, copies[src], len(shingle_sets)
    )
    output_columns = {
        "root": nodes[label_connected_components(len(shingle_sets), src, dst)],
        "links": link_counts.astype(np.int64),
    }
    return pa.table(
        {name: tile[name] for name in [*_SET_KEY_COLUMNS, "node"]} | output_columns
    ).filter(link_counts > 0)

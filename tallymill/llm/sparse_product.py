"""Compute one tile of the product of a document-by-n-gram incidence matrix and its transpose."""

import numpy as np
import pandas as pd

from tallymill.llm.ragged import RaggedArray, concat_ranges

# Columns contributing to more than this fraction of the tile's cells use dense multiplication.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_CELLS = 2**22
_PAIRS_AT_ONCE = 2**21


def count_shared_keys(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Count the keys each row of `left` shares with each row of `right`. Rows must be sets."""
    columns, keys = pd.factorize(np.concatenate([left.values, right.values]))
    postings = [
        _transpose(rows, column_ids, len(keys))
        for rows, column_ids in zip(
            (left, right), np.split(columns, [len(left.values)]), strict=True
        )
    ]
    product = np.zeros((len(left), len(right)), np.int64)
    pair_counts = postings[0].lengths * postings[1].lengths
    is_dense = pair_counts > _DENSITY_THRESHOLD * product.size

    dense_cols = np.flatnonzero(is_dense)
    for panel in np.array_split(
        dense_cols, len(dense_cols) * max(product.shape) // _PANEL_CELLS + 1
    ):
        a, b = (
            _to_dense_matrix(side.take(panel), n_rows)
            for side, n_rows in zip(postings, product.shape)
        )
        product += (a.T @ b).astype(np.int64)

    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    splits = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts[sparse_cols]) // _PAIRS_AT_ONCE))
        + 1
    )
    for panel in np.split(sparse_cols, splits) if len(sparse_cols) else []:
        a, b = (side.take(panel) for side in postings)
        match_counts = b.lengths[a.owners]
        flat_indices = np.repeat(a.values * len(right), match_counts)
        flat_indices += b.values[concat_ranges(b.offsets[a.owners], match_counts)]
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _transpose(rows: RaggedArray, columns: np.ndarray, n_columns: int) -> RaggedArray:
    """Build an inverted index from each column to the rows that contain it."""
    row_indices = rows.owners[np.argsort(columns)]
    return RaggedArray.of_lengths(
        row_indices, np.bincount(columns, minlength=n_columns)
    )


def _to_dense_matrix(columns: RaggedArray, n_rows: int) -> np.ndarray:
    matrix = np.zeros((len(columns), n_rows), np.float32)
    matrix[columns.owners, columns.values] = 1
    return matrix

"""NumPy kernels run within a search task: top-k cosine search between two blocks of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DISTANCE_DECIMALS = 9
MAX_COSINE_DISTANCE = 2.0

# Pairs per batch for float32 screening and for exact distances. Both bound a task's working memory.
_SCREENING_BATCH_SIZE = 1 << 20
_DISTANCE_BATCH_SIZE = 128


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2-D array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64. Rows are max-abs scaled first to avoid overflow and underflow."""
    rows = np.divide(
        matrix, np.abs(matrix).max(axis=1, keepdims=True), dtype=np.float64
    )
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows


def find_top_k(
    queries: np.ndarray,
    base: np.ndarray,
    k: int,
    max_distance: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, base indices and distances of each query's top ``k`` matches, sorted by query and distance.

    Both matrices must be L2-normalized. Ties are broken by the lower base index. Matches beyond a query's
    ``max_distance`` may be omitted.

    Pairs are screened in float32, with a margin that covers the worst-case rounding error. The remaining candidates
    are rescored pair by pair in float64, so a pair's distance does not depend on which block it is in.
    """
    margin = np.float32((queries.shape[1] + 8) * np.finfo(np.float32).eps)
    queries_f32 = queries.astype(np.float32)
    base_f32 = base.astype(np.float32)
    # Running top-k similarities per query; column 0 holds the lowest of them.
    top_k = np.full((len(queries), k), -np.inf, dtype=np.float32)
    if max_distance is not None:
        top_k[:] = 1 - max_distance[:, None]

    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for rows in _iter_chunks(
        np.arange(len(queries)), max(1, _SCREENING_BATCH_SIZE // len(base))
    ):
        similarity = queries_f32[rows] @ base_f32.T
        can_improve = similarity.max(axis=1) >= top_k[rows, 0] - margin
        rows = rows[can_improve]
        similarity = similarity[can_improve]
        merged = np.hstack([top_k[rows], similarity])
        merged.partition(-k, axis=1)
        top_k[rows] = merged[:, -k:]
        is_candidate = similarity >= top_k[rows, :1] - margin
        has_many_ties = np.count_nonzero(is_candidate, axis=1) > 2 * k + 16
        if has_many_ties.any():
            is_candidate[has_many_ties] = _break_ties(
                queries[rows[has_many_ties]], base, k
            )
        row, column = np.divmod(np.flatnonzero(is_candidate), len(base))
        candidates.append((rows[row], column, similarity[row, column]))

    query_rows, base_rows, similarity = map(np.concatenate, zip(*candidates))
    meets_threshold = similarity >= top_k[query_rows, 0] - margin
    query_rows = query_rows[meets_threshold]
    base_rows = base_rows[meets_threshold]
    distance = compute_pair_distances(queries, base, query_rows, base_rows)
    order = np.lexsort((base_rows, distance, query_rows))
    order = order[rank_within_groups(query_rows[order]) <= k]
    return query_rows[order], base_rows[order], distance[order]


def rank_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    """Return each element's 1-based row number within its group, given sorted group keys."""
    return (
        np.arange(1, len(sorted_groups) + 1)
        - np.searchsorted(sorted_groups, sorted_groups)
    ).astype(np.int32)


def build_hit_table(
    query_ids: pa.Array | pa.ChunkedArray, neighbors: pa.Table, distance: np.ndarray
) -> pa.Table:
    """Build a table of hits with query_id, the neighbor columns and distance."""
    return neighbors.add_column(0, "query_id", query_ids).append_column(
        "distance", pa.array(distance)
    )


def _break_ties(queries: np.ndarray, base: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of exactly ``k`` matches per query, for near-duplicates that float32 screening cannot separate."""
    quantized_distance = np.rint(
        (1 - queries @ base.T) * 10**DISTANCE_DECIMALS
    ).astype(np.int64)
    sort_keys = quantized_distance * len(base) + np.arange(len(base))
    return sort_keys <= np.partition(sort_keys, k - 1, axis=1)[:, k - 1 : k]


def compute_pair_distances(
    queries: np.ndarray, base: np.ndarray, query_rows: np.ndarray, base_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine distance for each given pair of L2-normalized query and base rows."""
    similarity = np.empty(len(query_rows))
    for pairs in _iter_chunks(np.arange(len(query_rows)), _DISTANCE_BATCH_SIZE):
        similarity[pairs] = np.einsum(
            "ij,ij->i", queries[query_rows[pairs]], base[base_rows[pairs]]
        )
    return np.round(np.clip(1 - similarity, 0, MAX_COSINE_DISTANCE), DISTANCE_DECIMALS)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))

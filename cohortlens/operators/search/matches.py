"""Running top-k matches for one task's queries, updated incrementally as base vectors are scanned."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.operators.search.kernel import (
    DISTANCE_DECIMALS,
    MAX_COSINE_DISTANCE,
    as_matrix,
    find_top_k,
    build_hit_table,
    rank_within_groups,
    normalize_rows,
)

# Number of vectors per side that are upcast to float64 and compared in one batch.
VECTOR_BATCH_SIZE = 2_048

# Each match is packed into an int64 sort key: quantized distance in the high bits, neighbor row index in the low bits.
_STEPS, _ROW_BITS = 10**DISTANCE_DECIMALS, 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_NO_MATCH = np.iinfo(np.int64).max


class Matches:
    """Accumulates the top ``k`` matches per row of ``queries``. Those beyond a query's ``max_distance`` may be omitted.

    Each match takes eight bytes, and a neighbor's columns are stored once regardless of how many queries it matches.
    """

    def __init__(
        self,
        queries: np.ndarray,
        k: int,
        max_distance: np.ndarray | float = MAX_COSINE_DISTANCE,
    ):
        self.reach = np.full(len(queries), max_distance)
        self._queries, self._k = queries, k
        self._best = np.full((len(queries), k), _NO_MATCH)
        self._neighbors: pa.Table | None = None

    def compare(self, base: pa.Table, query_rows: np.ndarray | None = None) -> None:
        """Match all queries, or only ``query_rows``, against ``base`` (neighbor_id, any payload, and embedding)."""
        query_rows = np.arange(len(self._queries)) if query_rows is None else query_rows
        for base_slice in _iter_batch_slices(base.num_rows if len(query_rows) else 0):
            block = base[base_slice].sort_by("neighbor_id")
            new_matches = []
            vectors = normalize_rows(as_matrix(block["embedding"]))
            for batch_rows in (
                query_rows[chunk] for chunk in _iter_batch_slices(len(query_rows))
            ):
                queries = normalize_rows(self._queries[batch_rows])
                query_idx, base_idx, distance = find_top_k(
                    queries, vectors, self._k, max_distance=self.reach[batch_rows]
                )
                if len(query_idx):
                    matched_idx, inverse_idx = np.unique(query_idx, return_inverse=True)
                    keys = np.full((len(matched_idx), self._k), _NO_MATCH)
                    quantized_distance = np.rint(distance * _STEPS).astype(np.int64)
                    keys[inverse_idx, rank_within_groups(query_idx) - 1] = (
                        quantized_distance << _ROW_BITS | base_idx
                    )
                    new_matches.append((batch_rows[matched_idx], keys))
            if new_matches:
                self._merge(block.drop_columns("embedding"), new_matches)

    def hits(self, query_ids: pa.Array | pa.ChunkedArray) -> Iterator[pa.Table]:
        """Yield the matches in batches, as tables of query_id, the neighbor columns, distance and hit_rank."""
        for batch in _iter_batch_slices(len(self._best)):
            query_idx, rank = np.nonzero(self._best[batch] != _NO_MATCH)
            if len(query_idx):
                keys = self._best[batch][query_idx, rank]
                neighbors = self._neighbors.take(keys & _ROW_MASK)
                distance = (keys >> _ROW_BITS) / _STEPS
                hits = build_hit_table(
                    query_ids[batch].take(query_idx), neighbors, distance
                )
                yield hits.append_column("hit_rank", pa.array(rank + 1, pa.int32()))

    def _merge(
        self, block: pa.Table, new_matches: list[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Reindex the neighbors referenced by existing and new matches in id order, then keep each query's top k."""
        neighbors = (
            block
            if self._neighbors is None
            else pa.concat_tables([self._neighbors, block])
        )
        key_batches = [
            (self._best[batch], 0) for batch in _iter_batch_slices(len(self._best))
        ]
        key_batches += [
            (keys, neighbors.num_rows - block.num_rows) for _, keys in new_matches
        ]
        is_used = np.zeros(neighbors.num_rows, bool)
        for keys, offset in key_batches:
            is_used[(keys[keys != _NO_MATCH] & _ROW_MASK) + offset] = True
        used_rows = np.flatnonzero(is_used)
        used_rows = used_rows[
            pc.sort_indices(neighbors["neighbor_id"].take(used_rows)).to_numpy()
        ]
        self._neighbors, row_mapping = neighbors.take(used_rows), np.zeros(
            neighbors.num_rows, np.int64
        )
        row_mapping[used_rows] = np.arange(len(used_rows))
        for keys, offset in key_batches:
            match_keys = keys[is_match := keys != _NO_MATCH]
            keys[is_match] = (
                match_keys & ~_ROW_MASK | row_mapping[(match_keys & _ROW_MASK) + offset]
            )
        for rows, keys in new_matches:
            self._best[rows] = np.sort(np.hstack([self._best[rows], keys]))[
                :, : self._k
            ]
            self.reach[rows] = np.minimum(
                self.reach[rows], (self._best[rows, -1] >> _ROW_BITS) / _STEPS
            )


def _iter_batch_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + VECTOR_BATCH_SIZE)
        for start in range(0, size, VECTOR_BATCH_SIZE)
    )

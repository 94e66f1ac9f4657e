"""Exact k-NN search over many regions, as a block nested-loop join with queries partitioned by region.

Replicating a query to every region within its search radius would shuffle more copies as the base grows. Instead, each
vector is shuffled once, into a block of bounded size. Each task then holds one query block and scans the base blocks
sequentially, comparing only the pairs that its distance bounds cannot prune.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortlens.operators.search.broadcast import hit_schema
from cohortlens.operators.search.cells import Cells, row_slices
from cohortlens.operators.search.families import CellTable
from cohortlens.operators.search.kernel import (
    as_matrix,
    compute_pair_distances,
    normalize_rows,
)
from cohortlens.operators.search.matches import Matches
from cohortlens.settings import BROADCAST_ROWS, VECTORS_PER_TASK
from cohortlens.storage.workspace import materialize

# Number of principal axes in the projection used for pruning, and a rounding tolerance that can only add candidates.
_OUTLINE_AXES, _OUTLINE_SLACK = 47, 1e-4

# Cost of computing one pair's distance individually, relative to screening one pair in a matrix product.
_SINGLE_PAIR_COST = 32

# Sentinel cell id for a row that acts as a query but is never returned as a neighbor.
_NO_CELL = -1

# monotonically_increasing_id() stores the row number within a partition in this many low bits, below the partition id.
_ROW_NUMBER_BITS = 33

_CELL_COLUMNS = ["cell", "family", "centre", "size", "radius"]


def exact_knn_sweep(
    queries: DataFrame,
    vectors: DataFrame,
    directory: CellTable,
    families: Cells,
    k: int,
    probes: int,
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbors, ranked. Its ``probes`` nearest cells set the initial radius.

    ``queries`` is a checkpoint with query_id, embedding and ``region``. ``vectors`` is the base with a ``cell`` column.
    """
    schema = hit_schema(queries.schema, vectors.drop("cell").schema, ranked=True)
    blocks = materialize(_blocks(queries, vectors, directory, k, probes))
    base = materialize(
        blocks.filter(col("members").isNotNull()).select("members", "cells")
    )
    query_blocks = blocks.filter(col("queries").isNotNull()).select(
        struct("queries", "cells").alias("asker")
    )
    return _scan_base_blocks(
        query_blocks, base, lambda rows, _: rows, families, k, schema
    )


def sweep_base(
    vectors: DataFrame, directory: CellTable, families: Cells, k: int, probes: int
) -> DataFrame:
    """Run ``exact_knn_sweep`` as a self-join. Each block serves as both queries and base, so vectors are stored once.

    ``vectors`` is a checkpoint of the base with a ``cell`` column. ``_is_surplus`` rows have ``k`` higher-ranked duplicates.
    """
    columns = vectors.drop("_is_surplus").columns
    # Rounding can assign an excess duplicate to an empty cell, which has no region. It can be queried from any region.
    assigned = _with_region(vectors, directory, "left").fillna({"region": 0})
    layout = _BlockLayout(assigned.groupBy("region").count())
    assigned = assigned.withColumn(
        "cell", when(col("_is_surplus"), _NO_CELL).otherwise(col("cell"))
    )

    def serialize_block(base: pa.Table) -> pa.Table:
        members, cells = _split_members_and_cells(base, columns)
        return pa.table(
            {"members": _serialize_table(members), "cells": _serialize_table(cells)}
        )

    def build_queries(members: pa.Table, cells: pa.Table) -> pa.Table:
        queries = pa.table(
            {"query_id": members["neighbor_id"], "embedding": members["embedding"]}
        )
        search_radius = np.where(
            members["cell"].to_numpy() == _NO_CELL,
            0,
            _initial_search_radius(queries, members, cells, k, probes),
        )
        return queries.append_column("reach", pa.array(search_radius))

    groups = layout.base_blocks(assigned.select(*columns, "region"), directory.rows)
    blocks = materialize(
        groups.applyInArrow(serialize_block, "members binary, cells binary").filter(
            col("members").isNotNull()
        )
    )
    query_blocks = blocks.select(struct("members", "cells").alias("asker"))
    ids = vectors.select("neighbor_id")
    schema = hit_schema(
        ids.toDF("query_id").schema,
        vectors.drop("cell", "_is_surplus").schema,
        ranked=True,
    )
    return _scan_base_blocks(query_blocks, blocks, build_queries, families, k, schema)


def _scan_base_blocks(
    query_blocks: DataFrame,
    base: DataFrame,
    build_queries: Callable[[pa.Table, pa.Table], pa.Table],
    families: Cells,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Scan all ``base`` blocks per query block, whose rows and cells ``build_queries`` maps to query_id, embedding and reach."""
    families_bc = base.sparkSession.sparkContext.broadcast(tuple(families))

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            if search is None:
                rows, query_cells = map(_deserialize_table, batch["asker"][0].values())
                search = _BlockSearch(
                    build_queries(rows, query_cells),
                    query_cells,
                    Cells(*families_bc.value),
                    k,
                )
            for members, cells in zip(batch["members"], batch["cells"]):
                search.compare(_deserialize_table(members), _deserialize_table(cells))
        for hits in search.hits() if search else ():
            yield from hits.to_batches()

    # Each partition holds at most one query block, so send it to the Python worker only with the first base block.
    is_first_row = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    block_pairs = base.coalesce(1).crossJoin(query_blocks.hint("shuffle_replicate_nl"))
    return block_pairs.withColumn("asker", when(is_first_row, col("asker"))).mapInArrow(
        match_blocks, schema
    )


class _BlockLayout:
    """Maps each region to one block and partition, or several if it is oversized, based on each side's row ``count``."""

    def __init__(self, sizes: DataFrame):
        spark = sizes.sparkSession
        layout = sizes.groupBy("region").agg(
            ceil(F.max("count") / VECTORS_PER_TASK.of(spark)).alias("parts")
        )
        # Safe to collect: at most one row per task.
        layout = layout.toArrow().sort_by("region")
        parts = layout["parts"].to_numpy()
        layout = layout.append_column("before", pa.array(np.cumsum(parts) - parts))
        self._regions = broadcast(spark.createDataFrame(layout))
        self._n_blocks = int(parts.sum())

    def query_blocks(self, queries: DataFrame) -> GroupedData:
        """Group queries by block. They must have a ``region`` column."""
        return self._by_block(self._dealt(queries, "query_id"))

    def base_blocks(self, members: DataFrame, cells: DataFrame) -> GroupedData:
        """Group base rows with a ``region`` column by block, replicating each region's ``cells`` to all its blocks."""
        exploded_parts = explode(sequence(lit(0), col("parts") - 1))
        centroids = (
            cells.select("region", *_CELL_COLUMNS)
            .join(self._regions, "region")
            .withColumn("part", exploded_parts)
        )
        return self._by_block(
            self._dealt(members, "neighbor_id").unionByName(
                centroids, allowMissingColumns=True
            )
        )

    def _dealt(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.join(self._regions, "region").withColumn(
            "part", pmod(xxhash64(key), col("parts"))
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        with_block_id = rows.withColumn(
            "block", (col("before") + col("part")).cast("int")
        )
        with_block_id = with_block_id.drop("region", "parts", "before", "part")
        return with_block_id.repartitionById(self._n_blocks, "block").groupBy("block")


def _blocks(
    queries: DataFrame, vectors: DataFrame, directory: CellTable, k: int, probes: int
) -> DataFrame:
    """Return one row and partition per block, holding its serialized queries, members and cells."""
    cells, columns = directory.rows, vectors.columns
    layout = _BlockLayout(
        queries.groupBy("region")
        .count()
        .union(cells.groupBy("region").agg(F.sum("size")))
    )

    def serialize_block(block_queries: pa.Table, base: pa.Table) -> pa.Table:
        members, block_cells = _split_members_and_cells(base, columns)
        block_queries = _downcast_vectors(
            pa.table(
                {
                    "query_id": block_queries["query_id"],
                    "embedding": block_queries["vector"],
                }
            )
        ).combine_chunks()
        if block_queries.num_rows:
            block_queries = block_queries.append_column(
                "reach",
                pa.array(
                    _initial_search_radius(
                        block_queries, members, block_cells, k, probes
                    )
                ),
            )
        return pa.table(
            {
                "queries": _serialize_table(block_queries),
                "members": _serialize_table(members),
                "cells": _serialize_table(block_cells),
            }
        )

    query_groups = layout.query_blocks(queries.withColumnRenamed("embedding", "vector"))
    groups = query_groups.cogroup(
        layout.base_blocks(_with_region(vectors, directory), cells)
    )
    return groups.applyInArrow(
        serialize_block, "queries binary, members binary, cells binary"
    )


def _with_region(
    vectors: DataFrame, directory: CellTable, how: str = "inner"
) -> DataFrame:
    join_hint = (
        "broadcast"
        if directory.at_most <= BROADCAST_ROWS.of(vectors.sparkSession)
        else "merge"
    )
    return vectors.join(
        directory.rows.select("cell", "region").hint(join_hint), "cell", how
    )


def _split_members_and_cells(
    block: pa.Table, columns: list[str]
) -> tuple[pa.Table, pa.Table]:
    """Split a base block into its vector rows and its cell metadata rows, each sorted by cell."""
    order = pc.sort_indices(block["cell"])
    members = _downcast_vectors(block.select(columns)).take(
        order.filter(block["centre"].is_null().take(order))
    )
    return members, block.select(_CELL_COLUMNS).filter(
        block["centre"].is_valid()
    ).sort_by("cell")


def _initial_search_radius(
    queries: pa.Table, members: pa.Table, cells: pa.Table, k: int, probes: int
) -> np.ndarray:
    """Return an upper bound on each query's k-th neighbor distance by probing the nearest cells in its own block."""
    matrix = as_matrix(queries["embedding"])
    cell_geometry = Cells.from_table(cells)
    probe_mask = np.vstack(
        [
            cell_geometry.closest(normalize_rows(matrix[rows]), probes, k)
            for rows in row_slices(*matrix.shape)
        ]
    )
    matches = Matches(matrix, k)
    for should_probe, cell in zip(probe_mask.T, _split_by_cell(members, cells)):
        matches.compare(cell, np.flatnonzero(should_probe))
    return matches.reach


class _BlockSearch:
    """Search state for one block of queries, which are located in ``query_cells``."""

    def __init__(
        self, queries: pa.Table, query_cells: pa.Table, families: Cells, k: int
    ):
        pa.default_memory_pool().release_unused()
        matrix = as_matrix(queries["embedding"])
        self._ids = queries["query_id"]
        self._homes = query_cells
        self._vectors = normalize_rows(matrix)
        self._matches = Matches(matrix, k, queries["reach"].to_numpy())
        self._axes = (
            np.linalg.eigh(self._vectors.T @ self._vectors)
            .eigenvectors[:, -_OUTLINE_AXES:]
            .copy()
        )
        self._outlines, self._reaches_family = self._outline(
            self._vectors
        ), self._within_reach(families)

    def compare(self, members: pa.Table, all_cells: pa.Table) -> None:
        """Update the top-k matches with one base block."""
        for family in pc.unique(all_cells["family"]).to_pylist():
            # The bisecting hyperplane between two centroids bounds a cell only if both are in the same family.
            query_cells, cells = (
                table.filter(pc.equal(table["family"], family))
                for table in (self._homes, all_cells)
            )
            probe_mask = self._within_reach(
                Cells.from_table(pa.concat_tables([cells, query_cells]))
            )
            for should_probe, cell in zip(
                probe_mask.T & self._reaches_family[:, family],
                _split_by_cell(members, cells),
            ):
                if cell.num_rows and should_probe.any():
                    self._matches.compare(
                        cell, self._hopeful(np.flatnonzero(should_probe), cell)
                    )

    def hits(self) -> Iterator[pa.Table]:
        """Return the ranked hits found so far."""
        return self._matches.hits(self._ids)

    def _within_reach(self, cells: Cells) -> np.ndarray:
        slices = row_slices(len(self._vectors), len(cells.sizes))
        return np.vstack(
            [
                cells.within_reach(self._vectors[rows], self._matches.reach[rows])
                for rows in slices
            ]
        )

    def _hopeful(self, rows: np.ndarray, cell: pa.Table) -> np.ndarray:
        """Return the queries in ``rows`` that may have a member of ``cell`` within their search radius.

        Projection bounds prune most pairs. If few remain for a query, only those are scored instead of the whole cell.
        """
        members = normalize_rows(as_matrix(cell["embedding"]))
        search_radius = self._matches.reach
        candidates = []
        projections = self._outline(members)
        for batch_rows in (
            rows[chunk] for chunk in row_slices(len(rows), len(projections))
        ):
            upper_bounds = self._outlines[batch_rows] @ projections.T
            threshold = (1 - search_radius[batch_rows] - _OUTLINE_SLACK).astype(
                np.float32
            )
            has_candidate = upper_bounds.max(axis=1) >= threshold
            batch_rows = batch_rows[has_candidate]
            is_candidate = upper_bounds[has_candidate] >= threshold[has_candidate, None]
            is_sparse = np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(
                axis=1
            ) * _SINGLE_PAIR_COST <= len(projections)
            row_idx, member_idx = np.divmod(
                np.flatnonzero(is_candidate[is_sparse]), len(projections)
            )
            query_idx = batch_rows[is_sparse][row_idx]
            candidates += [
                batch_rows[~is_sparse],
                query_idx[
                    compute_pair_distances(
                        self._vectors, members, query_idx, member_idx
                    )
                    <= search_radius[query_idx]
                ],
            ]
        return np.unique(np.concatenate(candidates))

    def _outline(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto the principal axes and append the residual norm. Dot products upper-bound similarity."""
        projected = vectors @ self._axes
        residual_norm = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", projected, projected), 0)
        )
        return np.column_stack([projected, residual_norm]).astype(np.float32)


def _split_by_cell(members: pa.Table, cells: pa.Table) -> Iterator[pa.Table]:
    """Yield the rows of ``members`` for each of ``cells``. ``members`` must be sorted by cell."""
    member_cells = members["cell"].to_numpy()
    cell_ids = cells["cell"].to_numpy()
    rows = members.drop_columns("cell")
    return (
        rows[start:stop]
        for start, stop in zip(
            member_cells.searchsorted(cell_ids),
            member_cells.searchsorted(cell_ids, "right"),
        )
    )


def _downcast_vectors(rows: pa.Table) -> pa.Table:
    """Cast the embedding column to float32 if the cast is lossless."""
    vectors = rows["embedding"]
    vectors_f32 = vectors.cast(pa.list_(pa.float32()))
    is_lossless = all(
        new.cast(old.type).equals(old)
        for new, old in zip(vectors_f32.chunks, vectors.chunks)
    )
    return (
        rows.set_column(rows.column_names.index("embedding"), "embedding", vectors_f32)
        if is_lossless
        else rows
    )


def _serialize_table(rows: pa.Table) -> pa.Array:
    """Serialize a table to a single Arrow IPC binary value, or null if it is empty."""
    if not rows.num_rows:
        return pa.nulls(1, pa.binary())
    pa.default_memory_pool().release_unused()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    buffer = sink.getvalue()
    return pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.py_buffer(np.array([0, buffer.size], np.int32)), buffer],
    )


def _deserialize_table(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()

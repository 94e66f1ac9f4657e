"""Co-partition queries with the cells they probe, in tasks of bounded size.

Neighboring cells are packed into regions. A query is shuffled once per region that it probes, along with the list of
cells it needs there. To handle skew, a region with too many vectors is split into parts and one with too many queries
into slices; each (part, slice) pair forms one tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cohortlens.operators.search.broadcast import hit_schema
from cohortlens.operators.search.families import CellTable
from cohortlens.operators.search.kernel import as_matrix, build_hit_table
from cohortlens.operators.search.matches import Matches
from cohortlens.settings import BROADCAST_ROWS, VECTORS_PER_TASK
from cohortlens.storage.workspace import materialize

# If there are more tiles than this, a task processes several of them sequentially.
MAX_TASKS = 100_000

# Up to this many probed cells are pushed down as an IN filter, so a stored index can skip the files of all other cells.
_MAX_LISTED_CELLS = 32_768

ROUTE_TYPE = "array<struct<region: int, cells: array<bigint>>>"


def mask_to_routes(
    probe_mask: np.ndarray, cell_ids: np.ndarray, regions: np.ndarray
) -> pa.Array:
    """Convert a query-by-cell boolean mask to one route per query, given the cells' ids and ascending regions."""
    query_idx, cell_idx = np.nonzero(probe_mask)
    region_offsets = np.flatnonzero(
        np.diff((query_idx << 32) + regions[cell_idx], prepend=-1)
    )
    cells = pa.ListArray.from_arrays(
        np.append(region_offsets, len(cell_idx)).astype(np.int32), cell_ids[cell_idx]
    )
    route_entries = pa.StructArray.from_arrays(
        [regions[cell_idx[region_offsets]], cells], ["region", "cells"]
    )
    route_offsets = np.searchsorted(
        query_idx[region_offsets], np.arange(len(probe_mask) + 1)
    )
    return pa.ListArray.from_arrays(route_offsets.astype(np.int32), route_entries)


def match_routes(
    routed_queries: DataFrame, vectors: DataFrame, directory: CellTable, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits in every tile that it is routed to.

    ``routed_queries`` has query_id, embedding, max_distance and route. ``vectors`` is the base with a ``cell`` column.
    """
    spark = routed_queries.sparkSession
    schema = hit_schema(routed_queries.schema, vectors.drop("cell").schema)
    query_regions = routed_queries.select(
        "query_id", col("embedding").alias("vector"), "max_distance", inline("route")
    )
    capacity = VECTORS_PER_TASK.of(spark)
    cells = directory.rows.drop("centre")
    slice_counts = query_regions.groupBy("region").agg(
        ceil(count("*") / capacity).alias("slices")
    )
    part_counts = cells.groupBy("region").agg(
        ceil(F.sum("size") / capacity).alias("parts")
    )
    layout = materialize(slice_counts.join(part_counts, "region"))
    n_tiles, n_regions = layout.agg(
        F.sum(col("parts") * col("slices")), F.max("region") + 1
    ).first()
    if not n_tiles:
        return spark.createDataFrame([], schema)

    # Both layouts have at most one row per cell.
    join_hint = (
        "broadcast" if directory.at_most <= BROADCAST_ROWS.of(spark) else "merge"
    )
    cell_layout = cells.select("cell", "region").join(layout.hint(join_hint), "region")
    if (
        len(probed_cells := cell_layout.select("cell").take(_MAX_LISTED_CELLS + 1))
        <= _MAX_LISTED_CELLS
    ):
        vectors = vectors.filter(
            f"cell IN ({', '.join(f'{row.cell}L' for row in probed_cells)})"
        )
    query_tiles = query_regions.join(layout.hint(join_hint), "region").withColumns(
        {"slice": _hash_bucket("slices", "query_id"), "part": _explode_buckets("parts")}
    )
    base_tiles = vectors.join(cell_layout.hint(join_hint), "cell").withColumns(
        {
            "slice": _explode_buckets("slices"),
            "part": _hash_bucket("parts", "neighbor_id"),
        }
    )

    def group_by_tile(df: DataFrame, columns: list[str]) -> GroupedData:
        """Assign tiles to tasks round-robin by id; hash partitioning would give some tasks several and others none."""
        tile_id = (
            col("region") + (col("part") * col("slices") + col("slice")) * n_regions
        )
        n_tasks = min(n_tiles, MAX_TASKS)
        tiled = df.select(
            *columns,
            tile_id.alias("tile"),
            pmod(tile_id, n_tasks).cast("int").alias("task"),
        )
        return tiled.repartitionById(n_tasks, "task").groupBy("task", "tile")

    def match_tile(queries: pa.Table, base: pa.Table) -> pa.Table:
        return _search_tile(queries, base, k)

    query_groups = group_by_tile(
        query_tiles, ["query_id", "vector", "max_distance", "cells"]
    )
    return query_groups.cogroup(
        group_by_tile(base_tiles, vectors.columns)
    ).applyInArrow(match_tile, schema)


def _hash_bucket(n_buckets_col: str, key_col: str) -> Column:
    return pmod(xxhash64(key_col), col(n_buckets_col))


def _explode_buckets(n_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(n_buckets_col) - 1))


def _search_tile(queries: pa.Table, base: pa.Table, k: int) -> pa.Table:
    members = base.drop_columns(["cell", "tile", "task"])
    member_cells = base["cell"].to_numpy()
    empty_hits = build_hit_table(
        queries["query_id"][:0], members.drop_columns("embedding")[:0], np.empty(0)
    )
    if not (queries.num_rows and base.num_rows):
        return empty_hits
    matches = Matches(
        as_matrix(queries["vector"]), k, queries["max_distance"].to_numpy()
    )
    routes = queries["cells"].combine_chunks()
    query_idx = routes.value_parent_indices().to_numpy()
    probed_cells = routes.flatten().to_numpy()
    for cell in np.intersect1d(member_cells, probed_cells):
        matches.compare(
            members.filter(member_cells == cell), query_idx[probed_cells == cell]
        )
    hit_tables = [
        hits.drop_columns("hit_rank") for hits in matches.hits(queries["query_id"])
    ]
    return pa.concat_tables(hit_tables) if hit_tables else empty_hits

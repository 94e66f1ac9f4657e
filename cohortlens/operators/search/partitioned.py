"""Partitioned k-NN search for when both sides are large, using a two-level inverted file (IVF) index.

Each vector is assigned to its nearest family (coarse cluster), then to the nearest cell in that family. Queries
likewise select families first and then probe a subset of the cells in each. Queries have the columns query_id and
embedding. The base has neighbor_id, any payload, and embedding.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    lit,
)
from pyspark.sql.types import StructType

from cohortlens.functions.draws import hash_uniform
from cohortlens.functions.numbers import long_array
from cohortlens.functions.vectors import fingerprint
from cohortlens.operators.joins import MAX_HOT_KEYS, repartition_vectors, salted_join
from cohortlens.operators.ranks import top_n_per_group
from cohortlens.operators.search.broadcast import hit_schema, keep_best
from cohortlens.operators.search.cells import Cells, row_slices
from cohortlens.operators.search.families import (
    CellTable,
    fit_two_level_centroids,
    assign_to_centroids,
    nearest_coarse_cluster,
)
from cohortlens.operators.search.kernel import (
    MAX_COSINE_DISTANCE,
    as_matrix,
    normalize_rows,
)
from cohortlens.operators.search.sweep import exact_knn_sweep, sweep_base
from cohortlens.operators.search.tiles import ROUTE_TYPE, mask_to_routes, match_routes
from cohortlens.settings import BROADCAST_ROWS, VECTORS_PER_TASK
from cohortlens.storage.workspace import materialize

# Use sqrt(n) cells for n vectors, which balances the cost of selecting cells against that of scanning them, or more if
# the average cell would otherwise exceed CELL_SIZE. Each family's cells are fitted in a single task.
CELL_SIZE = 2_048
CELLS_PER_FAMILY = 2_048
SAMPLE_PER_CELL = 32

# Number of cells that an exact search probes first to bound its search radius.
FIRST_PROBES = 4

# An exact search may shuffle a query to every region. Above this many regions, scan the base per query block instead.
MAX_ROUTED_REGIONS = 16

# Takes cells, normalized query vectors and their max_distance, and returns a mask of the cells each query should probe.
CellSelector = Callable[[Cells, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """An index of base vectors with a ``cell`` column, supporting searches for up to ``k`` neighbors.

    ``cells`` has the family, cell, centre, size and radius of each of the ``n_cells`` non-empty cells. An index that
    was built rather than loaded also has ``whole_base``, where ``_is_surplus`` flags rows excluded from ``vectors``.
    """

    vectors: DataFrame
    families: Cells
    cells: DataFrame
    n_cells: int
    k: int
    whole_base: DataFrame | None = None

    @classmethod
    def build(cls, base: DataFrame, k: int) -> "CellIndex":
        """Build the index by assigning base vectors to cells.

        In a large group of duplicate vectors only the ``k`` smallest ids are indexed, since ties are broken by id.
        """
        spark, (size, dim) = (
            base.sparkSession,
            base.agg(count("*"), F.max(F.size("embedding"))).first(),
        )
        if size == 0:
            empty_cells = spark.createDataFrame(
                [],
                "family int, cell long, centre array<double>, size long, radius double",
            )
            vectors = base.withColumn("cell", lit(0))
            families = Cells.from_table(empty_cells.toArrow())
            return cls(
                vectors,
                families,
                empty_cells,
                0,
                k,
                vectors.withColumn("_is_surplus", lit(False)),
            )

        target_cells = max(math.isqrt(size), size // CELL_SIZE)
        fraction = min(target_cells * SAMPLE_PER_CELL / size, 1)
        sample = base.select("neighbor_id", "embedding").filter(
            hash_uniform(col("neighbor_id"), "centres") < fraction
        )
        n_families = math.ceil(target_cells / CELLS_PER_FAMILY)
        sample = top_n_per_group(
            _with_fingerprint(sample), ["_copy_of"], ["neighbor_id"], k
        ).select(*sample.columns)
        family_centroids, cell_centroids = fit_two_level_centroids(
            sample, n_families, fraction * size / target_cells, dim
        )

        members, _ = _flag_excess_duplicates(
            base, "neighbor_id", k, BROADCAST_ROWS.default
        )
        members = members.withColumn(
            "_place", nearest_coarse_cluster(spark, family_centroids)
        )
        members = members.select(*base.columns, "_is_surplus", "_place.*")
        schema = (
            StructType(members.schema.fields.copy())
            .add("cell", "long")
            .add("angle", "double")
        )
        assigned = materialize(cell_centroids.apply(members, _assign_to_cells, schema))

        cell_aggs = (
            count("*").alias("size"),
            F.max("angle").alias("radius"),
            F.max("family_angle").alias("reach"),
        )
        indexed = assigned.filter(~col("_is_surplus"))
        cells = materialize(
            cell_centroids.rows.join(indexed.groupBy("cell").agg(*cell_aggs), "cell")
        )
        sizes = np.zeros(len(family_centroids), int)
        radii = np.zeros(len(family_centroids))
        n_cells = 0
        for family, *stats in (
            cells.groupBy("family")
            .agg(F.sum("size"), F.max("reach"), count("*"))
            .collect()
        ):
            sizes[family], radii[family], n_cells = (
                stats[0],
                stats[1],
                n_cells + stats[2],
            )
        families = Cells(family_centroids, sizes, radii)
        whole_base = assigned.select(*base.columns, "cell", "_is_surplus")
        return cls(
            indexed.select(*base.columns, "cell"),
            families,
            cells.drop("reach"),
            n_cells,
            k,
            whole_base,
        )

    def search_itself(self) -> DataFrame:
        """Return the exact ``k`` nearest neighbors of every base row, reusing the existing cell assignments.

        If at least half the rows are excess duplicates, it is cheaper to deduplicate and search the distinct vectors.
        """
        if 2 * self.families.sizes.sum() <= self.whole_base.count():
            return self.search_exactly(
                self.whole_base.select(
                    col("neighbor_id").alias("query_id"), "embedding"
                )
            )
        return sweep_base(
            self.whole_base, self.directory, self.families, self.k, FIRST_PROBES
        )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Return each query's exact ``k`` nearest neighbors."""
        is_large = (
            self.n_cells
            and self.directory.rows.select("region").distinct().count()
            > MAX_ROUTED_REGIONS
        )
        return self._per_distinct_vector(
            queries, self._swept_hits if is_large else self._routed_hits
        )

    def search_closest_cells(
        self, queries: DataFrame, families: int, probes: int
    ) -> DataFrame:
        """Return approximate ``k`` nearest neighbors from the ``probes`` nearest cells in each of the nearest ``families``.

        More cells are probed if those contain too few vectors.
        """

        def search(distinct_queries: DataFrame) -> DataFrame:
            routed = self._route(
                self._to_families(distinct_queries, self._closest(families)),
                self._closest(probes),
            )
            return keep_best(self._visit(routed), self.k)

        return self._per_distinct_vector(queries, search)

    @cached_property
    def directory(self) -> CellTable:
        """The cells with their ``region``: consecutive cells filling half a task, or less to keep all cores busy.

        Cached on first use because routes refer to regions, and the core count changes as executors are added or removed.
        """
        spark = self.vectors.sparkSession
        sizes = self.families.sizes
        vectors_per_core = math.ceil(
            sizes.sum() / spark.sparkContext.defaultParallelism
        )
        capacity = max(min(VECTORS_PER_TASK.of(spark) // 2, vectors_per_core), 1)
        family_offset = long_array(np.cumsum(sizes) - sizes)[col("family")]
        cell_offset = (
            family_offset
            + F.sum("size").over(Window.partitionBy("family").orderBy("cell"))
            - col("size")
        )
        return CellTable(
            self.cells.withColumn("region", floor(cell_offset / capacity).cast("int")),
            self.n_cells,
        )

    def _per_distinct_vector(
        self, queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Deduplicate queries by vector, search once per distinct vector, and join the hits back to all queries."""
        if not self.n_cells:
            schema = hit_schema(
                queries.schema, self.vectors.drop("cell").schema, ranked=True
            )
            return queries.sparkSession.createDataFrame([], schema)
        distinct_queries, fingerprints = _first_copies(queries, "query_id", 1)
        distinct_queries = distinct_queries.select(
            col("_copy_of").alias("query_id"),
            "embedding",
            lit(MAX_COSINE_DISTANCE).alias("max_distance"),
            array().cast("array<long>").alias("seen"),
        )
        hits = search_fn(distinct_queries).withColumnRenamed("query_id", "_copy_of")
        return salted_join(fingerprints, hits, ["_copy_of"]).drop("_copy_of")

    def _swept_hits(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the region of its nearest cell, then scan all regions for its exact neighbors."""

        def assign_region(members: pa.Table, cells: pa.Table) -> pa.Table:
            nearest, _ = assign_to_centroids(
                members["embedding"], as_matrix(cells["centre"])
            )
            return members.select(["query_id", "embedding"]).append_column(
                "region", cells["region"].take(nearest)
            )

        schema = StructType(
            [queries.schema["query_id"], queries.schema["embedding"]]
        ).add("region", "integer")
        assigned = materialize(
            self.directory.apply(
                self._to_families(queries, _select_nearest_cell), assign_region, schema
            )
        )
        return exact_knn_sweep(
            assigned, self.vectors, self.directory, self.families, self.k, FIRST_PROBES
        )

    def _routed_hits(self, queries: DataFrame) -> DataFrame:
        """Probe the nearest cells, then every other cell that could contain a hit within the k-th distance so far."""
        first_pass = self._route(
            self._to_families(queries, _select_nearest_cell),
            self._closest(FIRST_PROBES),
        )
        first_hits = materialize(keep_best(self._visit(first_pass), self.k))
        kth_distances = first_hits.filter(col("hit_rank") == self.k).select(
            "query_id", "distance"
        )
        bounded_queries = first_pass.join(kth_distances, "query_id", "left").select(
            "query_id",
            "embedding",
            coalesce("distance", lit(MAX_COSINE_DISTANCE)).alias("max_distance"),
            flatten("route.cells").alias("seen"),
        )
        second_pass = self._route(
            self._to_families(bounded_queries, Cells.within_reach), Cells.within_reach
        )
        return keep_best(
            first_hits.drop("hit_rank").unionByName(self._visit(second_pass)), self.k
        )

    def _closest(self, n_probes: int) -> CellSelector:
        k = self.k
        return lambda cells, vectors, _: cells.closest(vectors, n_probes, k)

    def _to_families(self, queries: DataFrame, selector: CellSelector) -> DataFrame:
        """Explode the queries into one row per selected ``family``."""
        if len(self.families.sizes) == 1:
            return queries.withColumn("family", lit(0))
        families_bc = queries.sparkSession.sparkContext.broadcast(tuple(self.families))

        @arrow_udf("array<int>")
        def select_families(embeddings: pa.Array, max_distances: pa.Array) -> pa.Array:
            families = Cells(*families_bc.value)
            vectors = normalize_rows(as_matrix(embeddings))
            slices = row_slices(len(vectors), len(families.sizes))
            masks = (
                row
                for rows in slices
                for row in selector(
                    families, vectors[rows], max_distances[rows].to_numpy()
                )
            )
            return pa.array(map(np.flatnonzero, masks), pa.list_(pa.int32()))

        return queries.withColumn(
            "family", explode(select_families("embedding", "max_distance"))
        )

    def _route(self, queries: DataFrame, selector: CellSelector) -> DataFrame:
        """Add a ``route`` column: the selected, not yet probed cells in the query's family, grouped by region."""

        def build_routes(members: pa.Table, cell_table: pa.Table) -> pa.Table:
            cells = Cells.from_table(cell_table)
            cell_ids = cell_table["cell"].to_numpy()
            regions = cell_table["region"].to_numpy()
            routes = []
            for batch in (
                members[rows] for rows in row_slices(members.num_rows, len(cell_ids))
            ):
                probe_mask = selector(
                    cells,
                    normalize_rows(as_matrix(batch["embedding"])),
                    batch["max_distance"].to_numpy(),
                )
                seen = batch["seen"].combine_chunks()
                query_idx = seen.value_parent_indices().to_numpy()
                seen_cells = seen.flatten().to_numpy()
                in_family = np.isin(seen_cells, cell_ids)
                probe_mask[
                    query_idx[in_family],
                    np.searchsorted(cell_ids, seen_cells[in_family]),
                ] = False
                routes.append(mask_to_routes(probe_mask, cell_ids, regions))
            return members.drop_columns(["seen", "family"]).append_column(
                "route", pa.concat_arrays(routes)
            )

        schema = StructType(
            [
                *queries.drop("seen", "family").schema,
                *StructType.fromDDL(f"route {ROUTE_TYPE}"),
            ]
        )
        return materialize(self.directory.apply(queries, build_routes, schema))

    def _visit(self, routed_queries: DataFrame) -> DataFrame:
        return match_routes(routed_queries, self.vectors, self.directory, self.k)


def sample_rows(base: DataFrame, size: int, target_size: int, salt: str) -> pa.Table:
    """Collect a deterministic sample of about ``target_size`` of the base's ``size`` rows, capped at twice that."""
    sample = base.filter(
        hash_uniform(col("neighbor_id"), salt) < target_size / size
    ).limit(2 * target_size)
    return sample.select("neighbor_id", "embedding").toArrow().sort_by("neighbor_id")


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_copy_of", fingerprint(col("embedding")))


def _first_copies(
    rows: DataFrame, key: str, max_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first ``max_copies`` rows by ``key`` per distinct vector, and a mapping of ``key`` to ``_copy_of``.

    Large duplicate groups are pre-filtered using only their keys, so that no task has to sort all their vectors.
    """
    flagged, fingerprints = _flag_excess_duplicates(rows, key, max_copies, MAX_HOT_KEYS)
    prefiltered = flagged.filter(~col("_is_surplus"))
    deduplicated = top_n_per_group(
        repartition_vectors(prefiltered, "_copy_of", fingerprints.count()),
        ["_copy_of"],
        [key],
        max_copies,
    )
    return deduplicated.select(*rows.columns, "_copy_of"), fingerprints


def _flag_excess_duplicates(
    rows: DataFrame, key: str, max_copies: int, n_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_copy_of`` fingerprint and ``_is_surplus`` flag, and a mapping of ``key`` to ``_copy_of``.

    Flags rows beyond the ``max_copies`` smallest keys in the ``n_groups`` largest duplicate groups. No vectors are shuffled.
    """
    fingerprinted = _with_fingerprint(rows)
    fingerprints = materialize(fingerprinted.select(key, "_copy_of"))
    large_groups = (
        fingerprints.groupBy("_copy_of").count().filter(col("count") > max_copies)
    )
    large_groups = large_groups.orderBy(desc("count"), "_copy_of").limit(n_groups)
    retained_keys = top_n_per_group(
        fingerprints.join(broadcast(large_groups), "_copy_of", "left_semi"),
        ["_copy_of"],
        [key],
        max_copies,
    )
    cutoff_keys = materialize(
        retained_keys.groupBy("_copy_of").agg(F.max(key).alias("_last"))
    )
    is_surplus = (col(key) > col("_last")).eqNullSafe(True).alias("_is_surplus")
    return (
        fingerprinted.join(broadcast(cutoff_keys), "_copy_of", "left").select(
            *fingerprinted.columns, is_surplus
        ),
        fingerprints,
    )


def _assign_to_cells(members: pa.Table, cells: pa.Table) -> pa.Table:
    nearest, angles = assign_to_centroids(
        members["embedding"], as_matrix(cells["centre"])
    )
    return members.append_column("cell", cells["cell"].take(nearest)).append_column(
        "angle", pa.array(angles)
    )


def _select_nearest_cell(
    cells: Cells, vectors: np.ndarray, _: np.ndarray
) -> np.ndarray:
    return cells.closest(vectors, 1, 1).argmax(axis=1)[:, None] == np.arange(
        len(cells.sizes)
    )

"""Vector search entry points, which choose a join strategy based on the measured input sizes."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.clinical import EMBEDDING_DIM
from cohortlens.functions.vectors import is_valid_vector
from cohortlens.operators.joins import salted_join
from cohortlens.operators.search.broadcast import (
    keep_best,
    search_broadcast_queries,
    search_broadcast_base,
)
from cohortlens.operators.search.cells import Cells
from cohortlens.operators.search.kernel import as_matrix, normalize_rows
from cohortlens.operators.search.partitioned import CellIndex, sample_rows
from cohortlens.session import limit_arrow_batch_size
from cohortlens.settings import BROADCAST_VECTORS
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import Versions
from cohortlens.storage.workspace import materialize

# Up to this many queries are cheap enough to broadcast without counting the inputs first.
FEW_QUERIES = 2_048
_MIN_QUERIES_PER_TASK = 256

# An approximate index is tuned to the target recall using this many of its own vectors as queries.
TUNING_QUERIES = 512
TARGET_RECALL = 0.98
MIN_PROBES = 6

# During tuning, a hit within this fraction of the distance to the second-nearest cell centroid is a near-duplicate.
# The tuning search fetches this many extra hits to make up for the near-duplicates it discards.
_NEAR_COPY_SHARE = 0.1
_ROOM_FOR_COPIES = 100

# An incremental update runs two searches. Above this fraction of stale patients, a full recompute is cheaper.
MAX_STALE_SHARE = 0.4

_UNBOUNDED_TYPES = ("string", "binary", "array", "map", "struct")
_INDEX_TABLES = ("vectors", "families", "cells")


def nearest(
    queries: DataFrame,
    base: DataFrame,
    k: int,
    *,
    query_id: str = "patient_id",
    base_id: str = "patient_id",
    payload: Sequence[str] = (),
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return the exact ``k`` nearest base rows for each query, or all of them if there are fewer. Ids must be unique.

    ``payload`` may be broadcast, so it is limited to fixed-size types; join text columns to the hits afterwards.
    """
    _validate_k(k)
    spark = base.sparkSession
    limit_arrow_batch_size(spark)
    broadcast_limit = BROADCAST_VECTORS.of(spark)
    query_vectors = _prepare_queries(queries, query_id, dim)
    base_vectors = _prepare_base(base, base_id, payload, dim)

    collected_queries = (
        None
        if queries is base
        else _collect_if_within_limit(query_vectors, min(FEW_QUERIES, broadcast_limit))
    )
    if collected_queries is not None:
        return _format_hits(
            search_broadcast_queries(collected_queries, base_vectors, k), query_id
        )

    # Counting the unfiltered rows still gives an upper bound, and avoids reading the vectors.
    query_count = _count_up_to(queries, broadcast_limit + 1)
    base_count = (
        query_count if queries is base else _count_up_to(base, broadcast_limit + 1)
    )
    if min(query_count, base_count) > broadcast_limit:
        index = CellIndex.build(base_vectors, k)
        hits = (
            index.search_itself()
            if queries is base and query_id == base_id
            else index.search_exactly(query_vectors)
        )
    elif query_count <= broadcast_limit < base_count:
        hits = search_broadcast_queries(query_vectors.toArrow(), base_vectors, k)
    else:
        if query_count <= broadcast_limit:
            # Repartition for parallelism: these queries span only a file or two, but are enough work for many cores.
            n_tasks = min(
                spark.sparkContext.defaultParallelism,
                1 + query_count // _MIN_QUERIES_PER_TASK,
            )
            query_vectors = query_vectors.repartition(n_tasks, "query_id")
        hits = search_broadcast_base(query_vectors, base_vectors.toArrow(), k)
    return _format_hits(hits, query_id)


def nearest_others(
    patients: DataFrame,
    base: DataFrame,
    k: int,
    *,
    payload: Sequence[str] = (),
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Run ``nearest`` for patients that are also rows of ``base``, excluding self-matches."""
    return drop_self_matches(
        nearest(patients, base, k + 1, payload=payload, dim=dim), k
    )


def update_nearest(
    hits: DataFrame, patients: DataFrame, changed_ids: DataFrame, k: int
) -> DataFrame:
    """Incrementally update the hits of ``nearest(patients, patients, k)`` after the vectors of ``changed_ids`` change.

    Only the changed patients, and those who had one as a neighbour, are recomputed. All other hits remain valid and
    can only be displaced by a changed patient. Falls back to a full recompute if too many patients are stale.
    """
    changed_ids = materialize(changed_ids)
    patients = patients.select("patient_id", "embedding")
    affected_ids = salted_join(
        hits, changed_ids.toDF("neighbor_id"), ["neighbor_id"]
    ).select("patient_id")
    stale_ids = materialize(changed_ids.union(affected_ids).distinct())
    if stale_ids.count() > max(
        BROADCAST_VECTORS.of(hits.sparkSession), MAX_STALE_SHARE * patients.count()
    ):
        patients = materialize(patients)
        return nearest(patients, patients, k)
    flagged_df = materialize(
        patients.join(stale_ids.withColumn("is_stale", lit(True)), "patient_id", "left")
    )
    new_candidates = nearest(
        flagged_df.where(col("is_stale").isNull()),
        flagged_df.join(changed_ids, "patient_id", "left_semi"),
        k,
    )
    candidates = (
        hits.join(stale_ids, "patient_id", "left_anti")
        .unionByName(new_candidates)
        .drop("hit_rank")
    )
    return nearest(flagged_df.where("is_stale"), flagged_df, k).unionByName(
        keep_best(candidates, k, "patient_id")
    )


def drop_self_matches(hits: DataFrame, k: int) -> DataFrame:
    """Drop self-matches from the ``k + 1`` hits of patients that are also base rows, keeping the top ``k``.

    A self-match has distance 0, so the hits ranked after it are known and can be renumbered without another sort.
    """
    is_after_self = (col("distance") > 0) | (col("neighbor_id") > col("patient_id"))
    return (
        hits.where(col("neighbor_id") != col("patient_id"))
        .withColumn("hit_rank", col("hit_rank") - is_after_self.cast("int"))
        .where(col("hit_rank") <= k)
    )


@dataclass(frozen=True)
class ApproximateIndex:
    """An index that probes only each query's closest cells. It may miss neighbours, but distances are exact.

    The number of coarse clusters to search (``families``) and cells to probe in each (``probes``) are tuned on
    the data when the index is built.
    """

    index: CellIndex
    families: int
    probes: int
    dim: int

    @classmethod
    def build(
        cls,
        base: DataFrame,
        k: int,
        *,
        base_id: str = "patient_id",
        payload: Sequence[str] = (),
        recall: float = TARGET_RECALL,
        dim: int = EMBEDDING_DIM,
    ) -> "ApproximateIndex":
        """Index ``base`` for top-``k`` searches, tuned to approximately the given ``recall``."""
        _validate_k(k)
        index = CellIndex.build(_prepare_base(base, base_id, payload, dim), k)
        return cls(index, *_estimate_probes_for_recall(index, recall), dim)

    def search(self, queries: DataFrame, query_id: str = "patient_id") -> DataFrame:
        """Return ``k`` hits per query, or all base rows if there are fewer. Queries do not affect each other."""
        hits = self.index.search_closest_cells(
            _prepare_queries(queries, query_id, self.dim), self.families, self.probes
        )
        return _format_hits(hits, query_id)

    def save(self, location: Location) -> None:
        """Save the index, replacing any previous version. Vectors are sorted by cell to enable file skipping."""
        index = self.index
        coarse_clusters = self.index.families
        cluster_table = pa.table(
            {
                "family": np.arange(len(coarse_clusters.sizes)),
                "centre": pa.array(
                    list(coarse_clusters.centres), pa.list_(pa.float64())
                ),
                "size": coarse_clusters.sizes,
                "radius": coarse_clusters.radii,
            }
        )
        metadata = dict(
            n_cells=index.n_cells,
            k=index.k,
            families=self.families,
            probes=self.probes,
            dim=self.dim,
        )
        sorted_vectors = index.vectors.repartitionByRange(
            "cell", "neighbor_id"
        ).sortWithinPartitions("cell")
        with Versions(location).publish() as folder:
            sorted_vectors.write.parquet((folder / "vectors").path)
            index.cells.write.parquet((folder / "cells").path)
            location.spark.createDataFrame(cluster_table).write.parquet(
                (folder / "families").path
            )
            (folder / "index.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, location: Location) -> "ApproximateIndex":
        """Load a saved index."""
        folder = Versions(location).require_live()[0]
        metadata = json.loads((folder / "index.json").read_text())
        vectors, coarse_clusters, cells = (
            folder.spark.read.parquet((folder / name).path) for name in _INDEX_TABLES
        )
        coarse_clusters = Cells.from_table(coarse_clusters.toArrow().sort_by("family"))
        return cls(
            CellIndex(
                vectors,
                coarse_clusters,
                cells,
                metadata.pop("n_cells"),
                metadata.pop("k"),
            ),
            **metadata,
        )


def _estimate_probes_for_recall(index: CellIndex, recall: float) -> tuple[int, int]:
    """Estimate how many coarse clusters and cells to probe, from an exact search for a sample of indexed vectors.

    Near-duplicates are excluded because they would inflate recall: they share an indexed vector's cell, whereas
    an unseen query has none.
    """
    n_coarse_clusters = len(index.families.sizes)
    if index.n_cells <= MIN_PROBES:
        return n_coarse_clusters, MIN_PROBES
    sample = sample_rows(
        index.vectors, int(index.families.sizes.sum()), TUNING_QUERIES, "tuning"
    )["embedding"]
    vectors = normalize_rows(as_matrix(sample))
    queries = pa.table({"query_id": np.arange(len(sample)), "embedding": sample})
    hits = search_broadcast_queries(queries, index.vectors, index.k + _ROOM_FOR_COPIES)
    hits = hits.select(
        "query_id",
        "hit_rank",
        "distance",
        "cell",
        shiftright("cell", 32).cast("int").alias("family"),
    )

    def rank_cells(cluster_hits: pa.Table, cells: pa.Table) -> pa.Table:
        centroid_distances = 1 - vectors @ as_matrix(cells["centre"]).T
        query_idx = cluster_hits["query_id"].to_numpy()
        ranks = _ranks(centroid_distances)[
            query_idx, np.searchsorted(cells["cell"], cluster_hits["cell"])
        ]
        next_cell_distances = np.sort(centroid_distances, axis=1)[
            query_idx, min(1, cells.num_rows - 1)
        ]
        return cluster_hits.append_column("cell_rank", pa.array(ranks)).append_column(
            "to_next_cell", pa.array(next_cell_distances)
        )

    schema = (
        StructType(hits.schema.fields.copy())
        .add("cell_rank", "long")
        .add("to_next_cell", "double")
    )
    ground_truth = (
        index.directory.apply(hits, rank_cells, schema)
        .toArrow()
        .to_pandas()
        .sort_values("hit_rank")
    )
    non_duplicates = ground_truth[
        ground_truth.distance
        > _NEAR_COPY_SHARE
        * ground_truth.groupby("query_id").to_next_cell.transform("min")
    ]
    neighbors = non_duplicates.groupby("query_id").head(index.k)
    if neighbors.empty:
        return MIN_PROBES, MIN_PROBES
    coarse_ranks = _ranks(1 - vectors @ index.families.centres.T)[
        neighbors.query_id, neighbors.family
    ]
    # Either level can miss a neighbour, so split the allowed recall loss between them.
    recall_per_level = recall if n_coarse_clusters == 1 else (1 + recall) / 2
    coarse_probes, cell_probes = (
        np.quantile(ranks, recall_per_level, method="higher")
        for ranks in (coarse_ranks, neighbors.cell_rank)
    )
    return int(coarse_probes), max(int(cell_probes), MIN_PROBES)


def _ranks(distances: np.ndarray) -> np.ndarray:
    return 1 + np.argsort(np.argsort(distances, axis=1), axis=1)


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"A search needs k of at least 1, not {k}.")


def _collect_if_within_limit(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect all rows as an Arrow table, or return None if there are more than ``limit``."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        return None
    return pa.Table.from_pylist(
        [row.asDict() for row in collected_rows], to_arrow_schema(rows.schema)
    )


def _count_up_to(rows: DataFrame, limit: int) -> int:
    """Return the row count capped at ``limit``, scanning only as many partitions as needed."""
    return len(rows.select().take(limit))


def _prepare_queries(rows: DataFrame, id_column: str, dim: int) -> DataFrame:
    return rows.where(is_valid_vector(col("embedding"), dim)).select(
        col(id_column).alias("query_id"), "embedding"
    )


def _prepare_base(
    rows: DataFrame, id_column: str, payload: Sequence[str], dim: int
) -> DataFrame:
    if unbounded_cols := [
        name
        for name, dtype in rows.dtypes
        if name in payload and dtype.startswith(_UNBOUNDED_TYPES)
    ]:
        raise ValueError(
            f"A payload must have a fixed size, unlike {', '.join(unbounded_cols)}."
        )
    valid_df = rows.where(is_valid_vector(col("embedding"), dim))
    return valid_df.select(col(id_column).alias("neighbor_id"), *payload, "embedding")


def _format_hits(hits: DataFrame, query_id: str) -> DataFrame:
    hit_cols = ["hit_rank", "neighbor_id", "distance"]
    payload = [
        column for column in hits.columns if column not in ("query_id", *hit_cols)
    ]
    return hits.select(col("query_id").alias(query_id), *hit_cols, *payload)

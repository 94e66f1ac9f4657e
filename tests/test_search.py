"""Tests for each nearest-neighbor search strategy, checked against brute-force search."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import SparkContext

from cohortlens import settings
from cohortlens.operators.search import (
    ApproximateIndex,
    nearest,
    nearest_others,
    partitioned,
)
from cohortlens.operators.search.cells import (
    Cells,
    angle,
    nearest_centroid,
    fit_ordered_centroids,
)
from cohortlens.operators.search.kernel import find_top_k, normalize_rows
from cohortlens.plans import neighbors, neighbors_sql, notes, notes_sql
from tests.support import (
    assert_same_rows,
    rows_by_key,
    get_physical_plan,
    read_input,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_inputs,
)

DIM = 12


def make_clustered_vectors(size: int, seed: int) -> np.ndarray:
    """Generate clustered vectors: about a third are duplicates of one vector, and some are scaled or jittered copies."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, DIM))
    vectors = centroids[rng.integers(6, size=size)] + rng.normal(
        scale=0.3, size=(size, DIM)
    )
    selector = rng.random(size)
    vectors[selector < 0.55] = centroids[0] + rng.normal(
        scale=1e-4, size=((selector < 0.55).sum(), DIM)
    )
    vectors[selector < 0.40] = centroids[0] * 2.0 ** rng.integers(
        -3, 3, size=((selector < 0.40).sum(), 1)
    )
    vectors[selector < 0.33] = centroids[0]
    return vectors


def make_vectors_df(spark, vectors: np.ndarray):
    """Build a hash-partitioned DataFrame of vectors with zero-padded IDs that sort in row order."""
    ids = [f"{row:05}" for row in range(len(vectors))]
    table = pa.table(
        {"patient_id": ids, "row": range(len(ids)), "embedding": list(vectors)}
    )
    return spark.createDataFrame(table).repartition(3, "row")


def pairwise_cosine_distances(queries: np.ndarray, base: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(base, axis=1)
    )
    return np.abs(np.round(1 - queries @ base.T / norm_products, 9))


def expected_hits(distances: np.ndarray, k: int) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "patient_id": f"{query_idx:05}",
                "hit_rank": rank,
                "neighbor_id": f"{base_idx:05}",
                "distance": query_distances[base_idx],
                "row": base_idx,
            }
            for query_idx, query_distances in enumerate(distances)
            for rank, base_idx in enumerate(
                np.argsort(query_distances, kind="stable")[:k], start=1
            )
        ]
    )


def compute_recall(hits, ground_truth, query_col: str) -> float:
    """Return recall@10: the fraction of hits no farther than their query's true 10th neighbor.

    Also asserts that the hits are complete and sorted by distance.
    """
    actual = rows_by_key(hits, query_col, "hit_rank")
    expected = rows_by_key(ground_truth, query_col, "hit_rank")
    assert actual.keys() == expected.keys()
    assert all(
        hit["distance"] >= actual[query_id, rank - 1]["distance"]
        for (query_id, rank), hit in actual.items()
        if rank > 1
    )
    return np.mean(
        [
            hit["distance"] <= expected[query_id, 10]["distance"]
            for (query_id, _), hit in actual.items()
        ]
    )


@given(
    st.integers(0, 10_000), st.integers(1, 40), st.integers(1, 200), st.integers(1, 15)
)
@hypothesis_settings(deadline=None, database=None, derandomize=True)
def test_find_top_k_matches_brute_force(seed, query_count, base_count, k):
    queries = make_clustered_vectors(query_count, seed)
    base = make_clustered_vectors(base_count, seed + 1)
    _, neighbor_indices, distances = find_top_k(
        normalize_rows(queries), normalize_rows(base), k
    )
    expected = expected_hits(pairwise_cosine_distances(queries, base), k)
    assert neighbor_indices.tolist() == expected["row"].to_pylist()
    assert distances.tolist() == expected["distance"].to_pylist()


def test_normalize_rows_handles_extreme_magnitudes():
    assert np.allclose(
        normalize_rows(np.array([[3e300, 4e300], [3e-310, 4e-310]])), [0.6, 0.8]
    )


@given(st.integers(0, 10_000), st.integers(1, 30), st.integers(0, 99))
@hypothesis_settings(deadline=None, database=None, derandomize=True)
def test_cells_containing_matches_are_never_pruned(seed, cell_count, cutoff_rank):
    queries = normalize_rows(make_clustered_vectors(30, seed))
    base = normalize_rows(make_clustered_vectors(100, seed + 1))
    centroids = fit_ordered_centroids(base, cell_count)
    cell_ids = nearest_centroid(base, centroids)
    radii = np.zeros(cell_count)
    np.maximum.at(radii, cell_ids, angle((base * centroids[cell_ids]).sum(axis=1)))
    distances = pairwise_cosine_distances(queries, base)
    max_distances = np.sort(distances, axis=1)[:, cutoff_rank]

    candidate_mask = Cells(
        centroids, np.bincount(cell_ids, minlength=cell_count), radii
    ).within_reach(queries, max_distances)
    assert candidate_mask[:, cell_ids][distances <= max_distances[:, None]].all()


def test_distant_cells_are_pruned():
    cells = Cells(np.eye(3), sizes=np.array([5, 5, 5]), radii=np.full(3, 0.7))
    assert cells.within_reach(np.eye(3)[:1], np.array([0.1])).tolist() == [
        [True, False, False]
    ]


@pytest.mark.parametrize(
    ("query_count", "base_count", "broadcast_limit", "step"),
    [
        (40, 400, 100, "scan("),
        (400, 90, 100, "answer("),
        (300, 400, 100, "match("),
        (30, 4, 0, "ExistingRDD"),
    ],
    ids=["few queries", "small base", "both large", "base smaller than k"],
)
def test_each_strategy_matches_brute_force(
    spark, configure, query_count, base_count, broadcast_limit, step
):
    configure(settings.BROADCAST_VECTORS, broadcast_limit)
    configure(settings.VECTORS_PER_TASK, 48)
    configure(settings.ROWS_PER_TASK, 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    queries = make_clustered_vectors(query_count, 1)
    base = make_clustered_vectors(base_count, 2)

    hits_df = nearest(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, base),
        7,
        payload=["row"],
        dim=DIM,
    )
    plan = get_physical_plan(hits_df)
    assert step in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert_same_rows(
        hits_df, expected_hits(pairwise_cosine_distances(queries, base), 7)
    )


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_nearest_others_excludes_self_matches_but_keeps_duplicate_vectors(
    spark, configure, broadcast_limit
):
    configure(settings.BROADCAST_VECTORS, broadcast_limit)
    vectors = make_clustered_vectors(200, 3)
    distances = pairwise_cosine_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    patients_df = make_vectors_df(spark, vectors)
    assert_same_rows(
        nearest_others(patients_df, patients_df, 5, payload=["row"], dim=DIM),
        expected_hits(distances, 5),
    )


def test_search_is_exact_under_dynamic_allocation(spark, configure, monkeypatch):
    configure(settings.BROADCAST_VECTORS, 0)
    vectors = make_clustered_vectors(200, 5)
    core_counts = itertools.cycle([2, 16, 5])
    patients_df = make_vectors_df(spark, vectors)
    monkeypatch.setattr(
        SparkContext, "defaultParallelism", property(lambda _: next(core_counts))
    )
    hits_df = nearest(patients_df, patients_df, 5, payload=["row"], dim=DIM)
    assert_same_rows(
        hits_df, expected_hits(pairwise_cosine_distances(vectors, vectors), 5)
    )


@pytest.mark.parametrize(
    "broadcast_limit", [250, 0], ids=["centres broadcast", "centres shuffled"]
)
def test_exact_and_approximate_search_with_two_level_index(
    spark, configure, scratch, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(partitioned, "CELL_SIZE", 15)
    monkeypatch.setattr(partitioned, "CELLS_PER_FAMILY", 25)
    configure(settings.BROADCAST_VECTORS, broadcast_limit)
    configure(settings.VECTORS_PER_TASK, 300)
    noise = np.random.default_rng(7).normal(size=(2_200, DIM))
    queries = np.vstack([make_clustered_vectors(100, 1), noise[:200]])
    base = np.vstack([make_clustered_vectors(1_000, 2), noise[200:]])
    expected = expected_hits(pairwise_cosine_distances(queries, base), 10)
    assert_same_rows(
        nearest(
            make_vectors_df(spark, queries),
            make_vectors_df(spark, base),
            10,
            payload=["row"],
            dim=DIM,
        ),
        expected,
    )

    ApproximateIndex.build(make_vectors_df(spark, base), 10, dim=DIM).save(scratch)
    ann_index = ApproximateIndex.load(scratch)
    assert (
        len(ann_index.index.families.sizes) > 4
        and ann_index.index.families.sizes.sum() / ann_index.index.n_cells <= 20
    )
    assert (
        compute_recall(
            ann_index.search(make_vectors_df(spark, queries)), expected, "patient_id"
        )
        >= 0.9
    )


def test_search_rejects_string_payload_columns(spark):
    patients_df = make_vectors_df(spark, make_clustered_vectors(3, 0)).selectExpr(
        "*", "patient_id AS note"
    )
    with pytest.raises(ValueError, match="fixed size"):
        nearest(patients_df, patients_df, 1, payload=["note"], dim=DIM)


def test_k_must_be_positive(spark):
    patients_df = make_vectors_df(spark, make_clustered_vectors(3, 0))
    with pytest.raises(ValueError, match="at least 1"):
        nearest(patients_df, patients_df, 0)


def test_approximate_index_maintains_recall_on_unclustered_data(spark):
    queries, base = np.split(np.random.default_rng(4).normal(size=(2100, DIM)), [100])
    ann_index = ApproximateIndex.build(make_vectors_df(spark, base), 10, dim=DIM)
    hits = ann_index.search(make_vectors_df(spark, queries)).toArrow()
    distances = pairwise_cosine_distances(queries, base)

    assert ann_index.probes < ann_index.index.n_cells
    assert compute_recall(hits, expected_hits(distances, 10), "patient_id") >= 0.95
    assert all(
        hit["distance"] == distances[int(hit["patient_id"]), int(hit["neighbor_id"])]
        for hit in collect_rows(hits)
    )


@pytest.mark.parametrize("jitter", [0, 1e-3])
def test_approximate_index_with_near_duplicates_maintains_recall_for_unseen_queries(
    spark, jitter
):
    rng = np.random.default_rng(6)
    queries, distinct_vectors = np.split(rng.normal(size=(500, DIM)), [200])
    base = np.repeat(distinct_vectors, 12, axis=0) + rng.normal(
        scale=jitter, size=(3600, DIM)
    )
    hits_df = ApproximateIndex.build(make_vectors_df(spark, base), 10, dim=DIM).search(
        make_vectors_df(spark, queries)
    )
    assert (
        compute_recall(
            hits_df,
            expected_hits(pairwise_cosine_distances(queries, base), 10),
            "patient_id",
        )
        >= 0.9
    )


def test_approximate_neighbor_graph_has_high_recall(spark):
    data_dir = get_sample_data_dir("sf0.01")
    edges = neighbors.approx_neighbor_graph(spark, data_dir).toArrow()
    assert all(
        patient_id != neighbor_id
        for patient_id, neighbor_id in rows_by_key(edges, "patient_id", "neighbor_id")
    )
    assert (
        compute_recall(
            edges, run_sql(data_dir, neighbors_sql.PATIENT_NEIGHBOR_GRAPH), "patient_id"
        )
        >= 0.9
    )


def test_saved_index_returns_same_hits_for_single_and_batch_queries(
    spark, scratch, tmp_path
):
    data_dir = get_sample_data_dir("sf0.01")
    batch_hits = notes.approx_note_search(spark, data_dir, scratch.path).toArrow()
    assert (
        compute_recall(
            batch_hits, run_sql(data_dir, notes_sql.NOTE_NEIGHBORS), "note_id"
        )
        >= 0.9
    )

    note_id = batch_hits["note_id"][0].as_py()
    single_note_rows = [
        note for note in read_input(data_dir, "new_notes") if note["note_id"] == note_id
    ]
    notes_only_dir = write_inputs(tmp_path / "one note", new_notes=single_note_rows)
    single_note_hits_df = notes.approx_note_search(
        spark, notes_only_dir, scratch.path, reuse_index=True
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(cell", get_physical_plan(single_note_hits_df)
    )
    assert_same_rows(
        single_note_hits_df,
        pa.Table.from_pylist(
            [hit for hit in collect_rows(batch_hits) if hit["note_id"] == note_id]
        ),
    )

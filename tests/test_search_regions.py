"""Tests for exact nearest-neighbor search across many regions, checked against brute force."""

import numpy as np
import pytest

from cohortlens import settings
from cohortlens.operators.search import (
    joins,
    nearest,
    partitioned,
    sweep,
    update_nearest,
)
from tests.support import assert_same_rows
from tests.test_search import (
    DIM,
    pairwise_cosine_distances,
    expected_hits,
    make_vectors_df,
    make_clustered_vectors,
)


@pytest.fixture(autouse=True)
def many_regions(configure, monkeypatch):
    configure(settings.BROADCAST_VECTORS, 90)
    configure(settings.VECTORS_PER_TASK, 40)
    monkeypatch.setattr(
        partitioned,
        "match_routes",
        lambda *_: pytest.fail("Queries were copied to other regions."),
    )


def test_queries_are_not_replicated_across_regions(spark, monkeypatch):
    monkeypatch.setattr(partitioned, "CELL_SIZE", 15)
    monkeypatch.setattr(partitioned, "CELLS_PER_FAMILY", 20)
    monkeypatch.setattr(sweep, "_OUTLINE_AXES", 5)
    noise = np.random.default_rng(7).normal(size=(500, DIM))
    queries = np.vstack([make_clustered_vectors(300, 1), noise[:100]])
    base = np.vstack([make_clustered_vectors(300, 2), noise[100:]])
    hits = nearest(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, base),
        10,
        payload=["row"],
        dim=DIM,
    )
    assert_same_rows(hits, expected_hits(pairwise_cosine_distances(queries, base), 10))


def test_incremental_update_across_regions_matches_full_recompute(spark):
    rng = np.random.default_rng(8)
    before = (
        (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 384)))
        .astype(np.float32)
        .astype(np.float64)
    )
    after = np.vstack(
        [before[-40:] + rng.normal(scale=0.1, size=(40, 384)), before[40:]]
    )
    old_hits, new_hits = (
        expected_hits(pairwise_cosine_distances(vectors, vectors), 5).drop_columns(
            "row"
        )
        for vectors in (before, after)
    )
    patients = make_vectors_df(spark, after)
    changed_ids = patients.filter("row < 40").select("patient_id")
    assert_same_rows(
        update_nearest(spark.createDataFrame(old_hits), patients, changed_ids, 5),
        new_hits,
    )


@pytest.mark.parametrize(("n_changed", "n_searches"), [(5, 2), (60, 1)])
def test_update_runs_single_search_when_most_patients_have_stale_hits(
    spark, configure, monkeypatch, n_changed, n_searches
):
    configure(settings.VECTORS_PER_TASK, 100)
    rng, search_calls = np.random.default_rng(9), []
    before = rng.normal(size=(150, 384))
    after = np.vstack([rng.normal(size=(n_changed, 384)), before[n_changed:]])
    old_hits, new_hits = (
        expected_hits(pairwise_cosine_distances(vectors, vectors), 5).drop_columns(
            "row"
        )
        for vectors in (before, after)
    )
    monkeypatch.setattr(
        joins, "nearest", lambda *args: search_calls.append(args) or nearest(*args)
    )
    patients = make_vectors_df(spark, after)
    changed_ids = patients.filter(patients.row < n_changed).select("patient_id")
    assert_same_rows(
        update_nearest(spark.createDataFrame(old_hits), patients, changed_ids, 5),
        new_hits,
    )
    assert len(search_calls) == n_searches

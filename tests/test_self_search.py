"""Tests for the nearest-neighbor self-join of all patients, checked against brute force."""

import numpy as np
import pytest

from cohortlens import settings
from cohortlens.operators.search import nearest, partitioned, sweep
from tests.support import assert_same_rows
from tests.test_search import (
    DIM,
    pairwise_cosine_distances,
    expected_hits,
    make_vectors_df,
    make_clustered_vectors,
)


def assert_matches_brute_force(spark, vectors: np.ndarray, k: int) -> None:
    patients = make_vectors_df(spark, vectors)
    hits = nearest(patients, patients, k, payload=["row"], dim=DIM)
    assert_same_rows(
        hits, expected_hits(pairwise_cosine_distances(vectors, vectors), k)
    )


def test_self_search_reuses_base_blocks_without_second_shuffle(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_VECTORS, 90)
    configure(settings.VECTORS_PER_TASK, 80)
    monkeypatch.setattr(sweep, "_OUTLINE_AXES", 5)
    monkeypatch.setattr(partitioned, "CELLS_PER_FAMILY", 12)
    monkeypatch.setattr(
        partitioned,
        "_first_copies",
        lambda *_: pytest.fail("Vectors were shuffled a second time."),
    )
    assert_matches_brute_force(
        spark,
        np.vstack(
            [
                make_clustered_vectors(400, 1),
                np.random.default_rng(7).normal(size=(150, DIM)),
            ]
        ),
        10,
    )


def test_per_pair_comparison_in_large_cells_matches_brute_force(spark, configure):
    configure(settings.BROADCAST_VECTORS, 90)
    assert_matches_brute_force(
        spark, np.random.default_rng(5).normal(size=(4_000, DIM)), 4
    )


def test_mostly_duplicate_vectors_are_deduplicated_before_search(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_VECTORS, 90)
    monkeypatch.setattr(
        partitioned,
        "sweep_base",
        lambda *_: pytest.fail("Every copy was searched for."),
    )
    assert_matches_brute_force(
        spark, np.tile(np.random.default_rng(3).normal(size=(10, DIM)), (20, 1)), 3
    )


def test_large_table_of_zero_vectors_returns_no_hits(spark, configure):
    configure(settings.BROADCAST_VECTORS, 5)
    patients = make_vectors_df(spark, np.zeros((20, DIM)))
    assert nearest(patients, patients, 3, dim=DIM).isEmpty()

"""Tests that a search task's peak memory does not scale with the size of its input batches or tiles."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cohortlens.operators.search import broadcast, nearest
from cohortlens.operators.search.matches import Matches
from cohortlens.operators.search.tiles import _search_tile
from tests.support import assert_same_rows
from tests.test_search import (
    DIM,
    pairwise_cosine_distances,
    expected_hits,
    make_vectors_df,
    make_clustered_vectors,
)


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_matches_are_independent_of_batch_order():
    queries = make_clustered_vectors(60, 1)
    base = make_clustered_vectors(500, 2)
    table = pa.table(
        {
            "neighbor_id": [f"{row:05}" for row in range(500)],
            "row": range(500),
            "embedding": list(base),
        }
    )
    matches = Matches(queries, 9)
    expected = expected_hits(pairwise_cosine_distances(queries, base), 9)
    for batch_indices in np.split(
        np.random.default_rng(3).permutation(500), [2, 5, 5, 100, 350]
    ):
        matches.compare(table.take(batch_indices))
    hits = pa.concat_tables(matches.hits(table["neighbor_id"])).rename_columns(
        {"query_id": "patient_id"}
    )
    assert_same_rows(hits.select(expected.column_names), expected)


def test_large_batch_is_not_upcast_all_at_once():
    vectors = np.random.default_rng(1).standard_normal((24_000, 384), np.float32)
    base = pa.table({"neighbor_id": range(len(vectors)), "embedding": list(vectors)})
    assert (
        measure_peak_bytes(lambda: Matches(vectors[:200], 10).compare(base))
        < vectors.nbytes
    )


def test_tile_is_not_upcast_all_at_once():
    vectors = np.random.default_rng(2).standard_normal((16_000, 384), np.float32)
    ids = np.arange(16_000)
    embeddings = pa.array(list(vectors))
    cells = ids % 32
    max_distances = np.full(len(ids), 2.0)
    queries = pa.table(
        {
            "query_id": ids,
            "vector": embeddings,
            "max_distance": max_distances,
            "cells": list(cells[:, None]),
        }
    )
    base = pa.table(
        {
            "neighbor_id": ids,
            "embedding": embeddings,
            "cell": cells,
            "tile": 0 * ids,
            "task": 0 * ids,
        }
    )
    assert measure_peak_bytes(lambda: _search_tile(queries, base, 3)) < vectors.nbytes


def test_matches_for_many_queries_are_merged_in_chunks():
    n_queries, k = 30_000, 50
    matches = Matches(np.ones((n_queries, 4)), k)
    first_block = pa.table({"neighbor_id": range(k)})
    candidates = [
        (rows, np.tile(np.arange(k), (len(rows), 1)))
        for rows in np.split(np.arange(n_queries), 15)
    ]
    matches._merge(first_block, candidates)
    second_block = pa.table({"neighbor_id": range(k, 2 * k)})
    assert (
        measure_peak_bytes(lambda: matches._merge(second_block, candidates))
        < 4 * n_queries * k
    )
    hits = pa.concat_tables(matches.hits(pa.array(range(n_queries))))
    assert np.array_equal(hits["neighbor_id"], np.tile(np.arange(k), n_queries))


def test_many_queries_keep_at_most_one_top_k_set_per_core(spark, monkeypatch):
    hit_counts = []
    original_keep_best = broadcast.keep_best
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        broadcast,
        "keep_best",
        lambda hits, k: hit_counts.append(hits.count()) or original_keep_best(hits, k),
    )
    monkeypatch.setattr(broadcast, "MAX_SCAN_HITS", 100, raising=False)
    queries = make_clustered_vectors(40, 1)
    base = make_clustered_vectors(600, 2)
    hits = nearest(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, base).repartition(4 * n_cores),
        5,
        payload=["row"],
        dim=DIM,
    )
    assert_same_rows(hits, expected_hits(pairwise_cosine_distances(queries, base), 5))
    assert hit_counts[0] <= n_cores * len(queries) * 5

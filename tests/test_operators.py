"""Tests for joins, order statistics, graph algorithms, clustering and sketches, checked against plain Python."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlens import settings
from cohortlens.clinical import LABS
from cohortlens.operators.graph import connected_components
from cohortlens.operators.imputation import impute_medians
from cohortlens.operators.joins import salted_join
from cohortlens.plans import cohorts, quality, shared_sql
from tests.support import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    vector,
    write_inputs,
)


def test_salted_join_spreads_hot_key_with_duplicate_rows_across_partitions(
    spark, configure
):
    configure(settings.ROWS_PER_TASK, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(3000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "id * 2 AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    hot_rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    )
    assert max(hot_rows_per_partition.values()) <= 500


@pytest.mark.parametrize("rows_per_task", [1000, 2])
def test_impute_medians_matches_sequential_two_pass_imputation(
    spark, configure, rows_per_task
):
    configure(settings.ROWS_PER_TASK, rows_per_task)
    rng = random.Random(5)
    registry_rows, lab_rows, expected = [], [], {}
    for site in range(200):
        patient_ids = range(rng.randint(1, 9))
        registered_ids = [
            patient_id for patient_id in patient_ids if rng.random() < 0.6
        ]
        labs = {
            patient_id: [
                rng.choice([None, rng.randint(-3, 3) + 0.0, 1 + rng.random() * 1e-9])
                for _ in LABS
            ]
            for patient_id in patient_ids
            if rng.random() < 0.75
        }
        registry_rows += [(site, patient_id) for patient_id in registered_ids]
        lab_rows += [(site, patient_id, *values) for patient_id, values in labs.items()]
        for index, lab in enumerate(LABS):
            first_pass = _fill_with_median(
                {patient_id: values[index] for patient_id, values in labs.items()}
            )
            second_pass = _fill_with_median(
                {
                    patient_id: first_pass.get(patient_id)
                    for patient_id in registered_ids
                }
            )
            expected |= {
                (site, patient_id, lab): value
                for patient_id, value in second_pass.items()
            }

    imputed_df = impute_medians(
        spark.createDataFrame(registry_rows, "site int, patient_id int"),
        spark.createDataFrame(
            lab_rows,
            "site int, patient_id int, wbc double, hemoglobin double, creatinine double",
        ),
        ["site"],
    )
    assert {
        (row.site, row.patient_id, lab): row[lab]
        for row in imputed_df.collect()
        for lab in LABS
    } == expected


def _fill_with_median(values: dict) -> dict:
    non_null_values = [value for value in values.values() if value is not None]
    median = statistics.median(non_null_values) if non_null_values else None
    return {key: median if value is None else value for key, value in values.items()}


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, configure
):
    configure(settings.ROWS_PER_TASK, 60)
    nodes = list(range(400))
    random.Random(8).shuffle(nodes)
    chain = nodes[:250]
    spokes = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in spokes),
        tuple(pair),
        tuple(pair[::-1]),
        (5000, 5000),
    ]

    edges_df = spark.createDataFrame(edges, "one int, other int").repartition(6, "one")
    roots = rows_by_key(connected_components(edges_df, "one", "other"), "node")
    expected = {
        node: min(component)
        for component in (chain, [*spokes, 999], pair)
        for node in component
        if node != min(component)
    }
    assert {node: row["root"] for node, row in roots.items()} == expected


def test_clusters_are_compact_and_converged(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assignments = rows_by_key(cohorts.embedding_clusters(spark, data_dir), "patient_id")
    patients = collect_rows(
        run_sql(
            data_dir,
            f"WITH {shared_sql.LABS_CTE}, {shared_sql.SEARCHABLE_CTE} "
            "SELECT id, vector, (creatinine > 2) IS TRUE AS is_rare FROM searchable LEFT JOIN labs ON id = patient_id",
        )
    )
    assert len(assignments) == len(patients)
    rows = [assignments[patient["id"]] for patient in patients]
    points = np.array(
        [patient["vector"] / np.linalg.norm(patient["vector"]) for patient in patients]
    )
    cluster_ids, labels = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    rare_counts = np.bincount(
        labels, weights=[patient["is_rare"] for patient in patients]
    )

    assert set(cluster_ids) <= set(range(16))
    assert np.allclose(
        [row["centre_distance"] for row in rows], assigned_distances, atol=1e-12
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert [row["cluster_size"] for row in rows] == np.bincount(labels)[labels].tolist()
    assert [row["rare_count"] for row in rows] == rare_counts[labels].tolist()


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    patients = [
        {"patient_id": str(i), "embedding": vector(i % 2, 1)} for i in range(20)
    ]
    data_dir = write_inputs(tmp_path, patient_embeddings=patients, patient_features=[])
    assignments_df = cohorts.embedding_clusters(spark, data_dir)
    assert {
        (row.cluster_size, round(row.centre_distance, 12))
        for row in assignments_df.collect()
    } == {(10, 0.0)}


def test_approximate_statistics_stay_within_error_bounds(spark, awkward):
    for data_dir in (get_sample_data_dir("sf0.1"), awkward):
        numeric_values = defaultdict(list)
        patient_ids = defaultdict(set)
        observations_sql = f"SELECT description, patient, {shared_sql.number('value')} AS number FROM observations"
        for row in collect_rows(
            run_sql(data_dir, f"{observations_sql} WHERE description IS NOT NULL")
        ):
            numeric_values[row["description"]] += (
                [] if row["number"] is None else [row["number"]]
            )
            patient_ids[row["description"]] |= {row["patient"]} - {None}

        profile = rows_by_key(
            quality.approx_observation_profile(spark, data_dir), "description"
        )
        assert profile.keys() == numeric_values.keys()
        for description, row in profile.items():
            values = np.sort(numeric_values[description])
            assert row["number_count"] == len(values)
            assert row["approx_patients"] == pytest.approx(
                len(patient_ids[description]), rel=0.05, abs=2
            )
            if not len(values):
                assert row["quintiles"] is None and row["approx_median"] is None
                continue
            assert (row["quintiles"][0], row["quintiles"][-1]) == (
                values[0],
                values[-1],
            )
            for quantile, value in zip(
                [0, 0.2, 0.4, 0.6, 0.8, 1, 0.5],
                [*row["quintiles"], row["approx_median"]],
            ):
                ranks = np.flatnonzero(values == value) + 1
                assert (
                    np.abs(ranks - quantile * len(values)).min()
                    <= 0.01 * len(values) + 1
                )

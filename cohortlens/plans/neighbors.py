"""Nearest-neighbor jobs over the stored patients, based on note similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, greatest, min_by

from cohortlens.clinical import DISTRIBUTION_SIZE, LABS, NUM_NEIGHBORS, SEED
from cohortlens.functions.draws import random_sort_key
from cohortlens.functions.labels import binary_label_or_null
from cohortlens.functions.vectors import to_double_vector, is_valid_vector
from cohortlens.operators import neighborhoods
from cohortlens.operators.graph import propagate_labels
from cohortlens.operators.imputation import impute_from_neighbors
from cohortlens.operators.joins import salted_join
from cohortlens.operators.search import (
    ApproximateIndex,
    drop_self_matches,
    nearest_others,
)
from cohortlens.sources.inputs import fingerprint_inputs, read_embeddings, read_labs
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize, resolve_output_folder

PANEL_SIZE = 200
ISOLATED_PATIENT_LIMIT = 100


def similar_patients(
    spark: SparkSession,
    data_dir: str,
    patient_id: str | None = None,
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Return a patient's nearest neighbors, ordered by distance, with their labs and the group's lab averages.

    ``patient_id`` defaults to the searchable patient with the smallest ID.
    """
    embeddings = read_embeddings(spark, data_dir)
    query = neighborhoods.select_patient(embeddings, patient_id)
    return neighborhoods.find_similar_patients(
        query, embeddings, read_labs(spark, data_dir), k
    )


def neighbor_distance_distribution(
    spark: SparkSession, data_dir: str, k: int = DISTRIBUTION_SIZE, seed: int = SEED
) -> DataFrame:
    """Summarize the distances from one randomly sampled patient to their ``k`` nearest neighbors (100 by default)."""
    return neighborhoods.sample_distance_distribution(
        read_embeddings(spark, data_dir), k, seed
    )


def query_panel_sample(
    spark: SparkSession, data_dir: str, size: int = PANEL_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of searchable patients to use as queries in experiments."""
    # The unpartitioned window runs over the sampled rows only.
    row_number = F.row_number().over(
        Window.orderBy(random_sort_key(col("patient_id"), seed), "patient_id")
    )
    return neighborhoods.sample_patients(
        read_embeddings(spark, data_dir), size, seed
    ).select(
        "patient_id",
        row_number.alias("draw_no"),
        "note",
        to_double_vector(col("embedding")).alias("embedding"),
    )


def patient_neighbor_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Build the exact k-nearest-neighbor graph, excluding self-matches, and write it to ``patient_neighbors``.

    The stored graph is reused unless the embeddings or ``k`` have changed, so jobs that depend on it share one copy
    when given the same ``output_dir``.
    """
    fingerprint = fingerprint_inputs(spark, data_dir, ["patient_embeddings"], k=k)
    embeddings = read_embeddings(spark, data_dir)
    table = StoredTable(resolve_output_folder(spark, output_dir) / "patient_neighbors")
    return table.read_or_make(
        fingerprint, lambda: nearest_others(embeddings, embeddings, k)
    )


def approx_neighbor_graph(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Build an approximate k-nearest-neighbor graph, for populations too large for exact search."""
    embeddings = read_embeddings(spark, data_dir)
    return drop_self_matches(
        ApproximateIndex.build(embeddings, k + 1).search(embeddings), k
    )


def isolated_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = ISOLATED_PATIENT_LIMIT,
) -> DataFrame:
    """Rank the patients with the highest mean neighbor distance, for whom neighbor-based evidence is weak."""
    # Distances have nine decimal places, so averaging as decimals avoids floating-point error and preserves ties.
    mean_distance = F.round(avg(col("distance").cast("decimal(18,9)")), 9).cast(
        "double"
    )
    patients = (
        patient_neighbor_graph(spark, data_dir, output_dir)
        .groupBy("patient_id")
        .agg(
            mean_distance.alias("mean_distance"),
            min_by("neighbor_id", "hit_rank").alias("nearest_id"),
            F.min("distance").alias("nearest_distance"),
        )
    )
    sort_order = [desc("mean_distance"), "patient_id"]
    # The unpartitioned window runs after the limit, so it processes at most `count` rows.
    row_number = F.row_number().over(Window.orderBy(*sort_order))
    return (
        patients.orderBy(*sort_order)
        .limit(count)
        .select(
            "patient_id",
            row_number.alias("isolation_rank"),
            "mean_distance",
            "nearest_id",
            "nearest_distance",
        )
    )


def neighbor_lab_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each missing lab value from the patient's ten nearest neighbors, falling back to the global mean."""
    labs = read_labs(spark, data_dir)
    incomplete_labs = labs.filter(greatest(*(col(lab).isNull() for lab in LABS)))
    edges = patient_neighbor_graph(spark, data_dir, output_dir)
    return impute_from_neighbors(
        labs,
        _join_neighbor_values(incomplete_labs, edges, labs.select("patient_id", *LABS)),
    )


def icu_label_spread(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate unknown ICU outcomes by label propagation over the patient neighbor graph."""
    label = binary_label_or_null(col("icu_admit")).alias("label")
    searchable_ids = (
        read_embeddings(spark, data_dir)
        .filter(is_valid_vector(col("embedding")))
        .select("patient_id")
    )
    patients = materialize(
        searchable_ids.join(
            read_labs(spark, data_dir).select("patient_id", label), "patient_id", "left"
        )
    )
    base_rate = patients.agg(avg("label")).first()[0] or 0.0

    unlabelled = patients.filter(col("label").isNull())
    edges = patient_neighbor_graph(spark, data_dir, output_dir)
    scores = propagate_labels(
        _join_neighbor_values(unlabelled, edges, patients), base_rate
    )
    return (
        unlabelled.select("patient_id")
        .join(scores, "patient_id", "left")
        .fillna({"spread_score": base_rate, "labelled_neighbors": 0})
    )


def _join_neighbor_values(
    patients: DataFrame, edges: DataFrame, values: DataFrame
) -> DataFrame:
    """Return the outgoing edges of ``patients``, left-joined to each neighbor's row in ``values``."""
    outgoing_edges = materialize(edges.join(patients, "patient_id", "left_semi"))
    return salted_join(
        outgoing_edges,
        values.withColumnRenamed("patient_id", "neighbor_id"),
        ["neighbor_id"],
        "left",
    )

"""Jobs that build cohorts of similar patients, mainly around patients with rare lab patterns.

A ``pattern`` is a SQL predicate on ``wbc``, ``hemoglobin`` and ``creatinine``; the default matches high creatinine.
Patients known to match the pattern are called anchors.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from cohortlens.clinical import COHORT_SIZE
from cohortlens.functions.labels import any_exceeds_threshold, binary_label_or_null
from cohortlens.operators.clustering import cluster_patients
from cohortlens.operators.graph import connected_components
from cohortlens.operators.joins import salted_join
from cohortlens.operators.neighborhoods import (
    RARE_LAB,
    RARE_CONDITION,
    summarize_cohorts,
    find_rare_cohorts,
    join_vectors_with_labs,
)
from cohortlens.operators.search import nearest
from cohortlens.sources.inputs import read_embeddings, read_labs
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize, resolve_output_folder

CLUSTERS = 16

LAB_PATTERNS = {
    "high_wbc": "wbc > 12",
    "low_hemoglobin": "hemoglobin < 10",
    "wbc_and_creatinine": "wbc > 12 AND creatinine > 2",
}


def rare_pattern_cohorts(
    spark: SparkSession,
    data_dir: str,
    k: int = COHORT_SIZE,
    pattern: str = RARE_CONDITION,
) -> DataFrame:
    """Summarize each anchor's cohort of ``k`` nearest neighbors (50 by default)."""
    return summarize_cohorts(_find_rare_cohorts(spark, data_dir, k, pattern))


def rare_cohort_members(
    spark: SparkSession,
    data_dir: str,
    k: int = COHORT_SIZE,
    pattern: str = RARE_CONDITION,
) -> DataFrame:
    """Return non-anchor patients that belong to an anchor's cohort, as candidates for lab testing."""
    nearest_anchor = F.min(struct("distance", "anchor_id"))
    return (
        _find_rare_cohorts(spark, data_dir, k, pattern)
        .filter(~col("is_anchor"))
        .groupBy(col("neighbor_id").alias("patient_id"))
        .agg(
            count("*").alias("anchor_count"),
            nearest_anchor["anchor_id"].alias("nearest_anchor_id"),
            nearest_anchor["distance"].alias("distance"),
            F.max(RARE_LAB).alias(RARE_LAB),
        )
    )


def rare_pattern_components(
    spark: SparkSession,
    data_dir: str,
    k: int = COHORT_SIZE,
    pattern: str = RARE_CONDITION,
) -> DataFrame:
    """Cluster anchors into connected components, with an edge wherever one anchor is in another's cohort."""
    hits = materialize(_find_rare_cohorts(spark, data_dir, k, pattern))
    edges = hits.filter("is_anchor")
    components = connected_components(
        edges, "anchor_id", "neighbor_id"
    ).withColumnRenamed("node", "anchor_id")
    anchors = materialize(
        hits.filter(col("hit_rank") == 1)
        .join(components, "anchor_id", "left")
        .select("anchor_id", coalesce("root", "anchor_id").alias("cluster_id"))
    )
    cluster_sizes = anchors.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return salted_join(anchors, cluster_sizes, ["cluster_id"]).select(
        "anchor_id", "cluster_id", "cluster_size"
    )


def lab_pattern_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: Mapping[str, str] = LAB_PATTERNS,
    k: int = COHORT_SIZE,
) -> DataFrame:
    """Compare ICU rates per named pattern across anchors, lookalikes (by note similarity) and all other patients.

    All patterns share a single search. Cohorts are written to ``pattern_cohorts`` with anchor, member and distance.
    """
    if not patterns:
        raise ValueError("Give at least one pattern.")
    matched_patterns = array_compact(
        array(*(when(expr(condition), name) for name, condition in patterns.items()))
    )
    columns = matched_patterns.alias("met"), binary_label_or_null(
        col("icu_admit")
    ).alias("label")
    patients = join_vectors_with_labs(
        read_embeddings(spark, data_dir), read_labs(spark, data_dir), *columns
    )
    anchors = patients.filter(size("met") > 0).withColumnRenamed(
        "patient_id", "anchor_id"
    )
    cohorts = StoredTable(
        resolve_output_folder(spark, output_dir) / "pattern_cohorts"
    ).replace(
        nearest(anchors, patients, k, query_id="anchor_id")
        .withColumnRenamed("neighbor_id", "member_id")
        .join(anchors.select("anchor_id", "met"), "anchor_id")
        .select(
            explode("met").alias("pattern_name"), "anchor_id", "member_id", "distance"
        )
    )

    memberships = cohorts.groupBy(col("member_id").alias("patient_id")).agg(
        collect_set("pattern_name").alias("near")
    )
    name = col("pattern_name")
    role = when(array_contains("met", name), "anchor").when(
        array_contains("near", name), "lookalike"
    )
    roles = (
        patients.join(memberships, "patient_id", "left")
        .withColumn("pattern_name", explode(lit(list(patterns))))
        .select(
            "pattern_name", role.otherwise("other").alias("role"), "patient_id", "label"
        )
    )
    # Add placeholder rows with a null patient_id so that roles with no patients still appear in the output.
    placeholders = spark.range(1).select(
        explode(lit(list(patterns))).alias("pattern_name")
    )
    placeholders = placeholders.withColumn(
        "role", explode(lit(["anchor", "lookalike", "other"]))
    )
    return (
        roles.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("pattern_name", "role")
        .agg(
            count("patient_id").alias("patient_count"),
            count("label").alias("labelled_count"),
            avg("label").alias("icu_share"),
        )
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster patients by note embedding and count the high-creatinine patients in each cluster."""
    patients = join_vectors_with_labs(
        read_embeddings(spark, data_dir), read_labs(spark, data_dir), RARE_LAB
    )
    rare_count = count_if(any_exceeds_threshold(RARE_LAB)).alias("rare_count")
    return cluster_patients(patients, clusters, [rare_count]).drop(RARE_LAB)


def _find_rare_cohorts(
    spark: SparkSession, data_dir: str, k: int, pattern: str
) -> DataFrame:
    return find_rare_cohorts(
        read_embeddings(spark, data_dir), read_labs(spark, data_dir), k, pattern
    )

"""Per-query aggregations of search hits: lab profiles, distance distributions and risk scores.

``hits`` is the result of a search. A query has at most k hits, so grouping by query is always bounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    desc,
    expr,
    get,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
)

from cohortlens.clinical import (
    COHORT_SIZE,
    DISTRIBUTION_SIZE,
    LAB_THRESHOLDS,
    LABS,
    NUM_NEIGHBORS,
    RISK_THRESHOLD,
    SEED,
)
from cohortlens.functions.draws import random_sort_key
from cohortlens.functions.labels import binary_label_or_null, predicts_icu
from cohortlens.functions.numbers import stable_mean
from cohortlens.functions.vectors import is_valid_vector
from cohortlens.operators.joins import (
    repartition_vectors,
    left_join_large_table,
    with_scalar_aggregates,
)
from cohortlens.operators.search import nearest
from cohortlens.storage.workspace import materialize

LAB_AVG_COLUMNS = {
    "wbc": "neighbor_wbc_avg",
    "hemoglobin": "neighbor_hb_avg",
    "creatinine": "neighbor_creatinine_avg",
}

# By default, cohort anchors are patients with an abnormal value for this lab. Callers can pass another SQL condition.
RARE_LAB = "creatinine"
RARE_CONDITION = f"{RARE_LAB} > {LAB_THRESHOLDS[RARE_LAB]}"

# Labs used in the risk score.
RISK_LABS = ("creatinine", "wbc")
SCORE_DECIMALS = 9

MAX_ALERTS = 500
# Summary text attached to every alert, flagged or not.
ALERT_SUMMARY = "Neighbor evidence supports elevated risk"

# Each sampling task sends its top rows, vectors included, to a single final task; this bounds that task's input.
_MAX_SAMPLE_TASKS = 8_192


def sample_patients(
    embeddings: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of ``sample_size`` patients with valid vectors, in sampling order."""
    valid_df = embeddings.filter(is_valid_vector(col("embedding"))).coalesce(
        _MAX_SAMPLE_TASKS
    )
    return valid_df.orderBy(
        random_sort_key(col("patient_id"), seed), "patient_id"
    ).limit(sample_size)


def select_patient(embeddings: DataFrame, patient_id: str | None = None) -> DataFrame:
    """Select the given patient, defaulting to the smallest patient id that has a valid vector."""
    if patient_id is not None:
        return embeddings.filter(col("patient_id") == patient_id)
    return (
        embeddings.filter(is_valid_vector(col("embedding")))
        .orderBy("patient_id")
        .limit(1)
    )


def join_vectors_with_labs(
    embeddings: DataFrame, labs: DataFrame, *columns: str | Column
) -> DataFrame:
    """Left join valid vectors with the selected ``labs`` columns, for use as search payload.

    With many queries, this one-to-one join is cheaper than joining the hits, and avoids skew from neighbours
    shared by many patients. The result is materialized because a search reads its inputs repeatedly.
    """
    vectors = embeddings.filter(is_valid_vector(col("embedding"))).select(
        "patient_id", "embedding"
    )
    vectors = repartition_vectors(vectors, "patient_id", embeddings.count())
    return materialize(
        vectors.join(labs.select("patient_id", *columns), "patient_id", "left")
    )


def with_neighbor_columns(hits: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the neighbour's columns from ``patients`` to each hit. With few queries, this avoids shuffling vectors."""
    return left_join_large_table(
        hits, patients.withColumnRenamed("patient_id", "neighbor_id"), ["neighbor_id"]
    )


def with_neighbor_notes(hits: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add the neighbour's ``note`` to each hit. Notes are unbounded in size, so they cannot be search payload."""
    return with_neighbor_columns(hits, embeddings.select("patient_id", "note"))


def with_group_averages(hits: DataFrame, query_id: str) -> DataFrame:
    """Add per-query lab averages and ``neighbor_count`` to each hit. ``hits`` must include the lab columns."""
    query_window = Window.partitionBy(query_id)
    averages = {
        name: avg(lab).over(query_window) for lab, name in LAB_AVG_COLUMNS.items()
    }
    return hits.withColumns(
        {**averages, "neighbor_count": count("*").over(query_window)}
    )


def find_similar_patients(
    patient: DataFrame, embeddings: DataFrame, labs: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return one patient's ``k`` nearest neighbours, closest first, with their notes, labs and group averages."""
    hits = with_neighbor_notes(
        with_neighbor_columns(nearest(patient, embeddings, k), labs), embeddings
    )
    return (
        with_group_averages(hits, "patient_id")
        .orderBy("hit_rank")
        .select(
            col("neighbor_id").alias("patient_id"),
            col("note").alias("combined_text"),
            *LABS,
            *LAB_AVG_COLUMNS.values(),
            "neighbor_count",
            "distance",
        )
    )


def build_neighbor_profiles(hits: DataFrame, query_id: str) -> DataFrame:
    """Aggregate hits with labs and outcomes into each query's neighbour ids, lab averages and ICU admission rate."""
    return hits.groupBy(query_id).agg(
        sort_array(collect_list(struct("hit_rank", "neighbor_id")))[
            "neighbor_id"
        ].alias("neighbor_ids"),
        count("*").alias("neighbor_count"),
        *(avg(lab).alias(name) for lab, name in LAB_AVG_COLUMNS.items()),
        avg(binary_label_or_null(col("icu_admit"))).alias("neighbor_icu_share"),
    )


def compute_distance_distributions(hits: DataFrame, query_id: str) -> DataFrame:
    """Compute each query's hit count and the minimum, quintiles and maximum of its hit distances."""
    hit_count = size("distances")
    quintiles = (
        get("distances", greatest(ceil(hit_count * i / 5) - 1, lit(0)).cast("int"))
        for i in range(6)
    )
    return (
        hits.groupBy(query_id)
        .agg(sort_array(collect_list("distance")).alias("distances"))
        .select(
            query_id,
            hit_count.cast("bigint").alias("neighbors_considered"),
            array_min("distances").alias("min_distance"),
            array(*quintiles).alias("quintile_distances"),
            array_max("distances").alias("max_distance"),
        )
    )


def sample_distance_distribution(
    embeddings: DataFrame, k: int = DISTRIBUTION_SIZE, seed: int = SEED
) -> DataFrame:
    """Compute the distance distribution for one randomly sampled patient, identified by ``query_id``."""
    query = sample_patients(embeddings, 1, seed).withColumnRenamed(
        "patient_id", "query_id"
    )
    return compute_distance_distributions(
        nearest(query, embeddings, k, query_id="query_id"), "query_id"
    )


def find_rare_cohorts(
    embeddings: DataFrame,
    labs: DataFrame,
    k: int = COHORT_SIZE,
    condition: str = RARE_CONDITION,
) -> DataFrame:
    """Search all patients for the neighbours of each anchor, a patient whose labs match the SQL ``condition``.

    Each hit includes ``anchor_id`` and the neighbour's creatinine and ``is_anchor`` flag.
    """
    patients = join_vectors_with_labs(
        embeddings, labs, RARE_LAB, expr(condition).alias("is_anchor")
    ).fillna({"is_anchor": False})
    anchors = patients.filter("is_anchor").withColumnRenamed("patient_id", "anchor_id")
    return nearest(
        anchors, patients, k, query_id="anchor_id", payload=[RARE_LAB, "is_anchor"]
    )


def summarize_cohorts(cohorts: DataFrame) -> DataFrame:
    """Return each anchor's cohort size and minimum and maximum distance, largest cohort first."""
    return (
        cohorts.groupBy("anchor_id")
        .agg(
            count("*").alias("neighbor_count"),
            F.min("distance").alias("closest"),
            F.max("distance").alias("farthest"),
        )
        .orderBy(desc("neighbor_count"), "anchor_id")
    )


def compute_lab_maxima(labs: DataFrame) -> DataFrame:
    """Return a single row with ``max_<lab>`` for each lab used in the risk score."""
    return labs.agg(*(F.max(lab).alias(f"max_{lab}") for lab in RISK_LABS))


def with_risk_component(hits: DataFrame, lab_maxima: DataFrame) -> DataFrame:
    """Add ``component``, the mean of scaled creatinine, scaled WBC and similarity, to hits with labs.

    Null labs are treated as 0. If a lab's maximum is 0 or null, scaling is undefined and the result is null.
    """
    creatinine, wbc = (
        try_divide(coalesce(lab, lit(0.0)), col(f"max_{lab}")) for lab in RISK_LABS
    )
    component = (creatinine + wbc + (1 - col("distance"))) / 3
    return with_scalar_aggregates(hits, lab_maxima).select(
        *hits.columns, component.alias("component")
    )


def compute_risk_scores(
    hits: DataFrame, lab_maxima: DataFrame, query_id: str = "patient_id"
) -> DataFrame:
    """Aggregate hits with labs into each query's ``heuristic_risk_score``, ``icu_flag`` and ``nearest_id``."""
    scores = (
        with_risk_component(hits, lab_maxima)
        .groupBy(query_id)
        .agg(
            _risk_score(collect_list("component")).alias("heuristic_risk_score"),
            min_by("neighbor_id", "hit_rank").alias("nearest_id"),
        )
    )
    return scores.select(query_id, "heuristic_risk_score", _icu_flag(), "nearest_id")


def build_risk_evidence(
    hits: DataFrame, lab_maxima: DataFrame, query_id: str
) -> DataFrame:
    """Add the per-hit ``component`` and the per-query risk score and ICU flag to hits with labs."""
    score = _risk_score(collect_list("component").over(Window.partitionBy(query_id)))
    return (
        with_risk_component(hits, lab_maxima)
        .withColumn("heuristic_risk_score", score)
        .select("*", _icu_flag())
    )


def score_all_patients(
    embeddings: DataFrame, labs: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Score every patient with a valid vector from their ``k`` nearest neighbours, including the self-match."""
    patients = join_vectors_with_labs(embeddings, labs, *RISK_LABS)
    return compute_risk_scores(
        nearest(patients, patients, k, payload=RISK_LABS), compute_lab_maxima(labs)
    )


def build_top_alerts(
    scores: DataFrame,
    limit: int = MAX_ALERTS,
    threshold: float = RISK_THRESHOLD,
    summary: str = ALERT_SUMMARY,
) -> DataFrame:
    """Build alert rows for the ``limit`` highest-scoring patients, with the current timestamp."""
    score = col("heuristic_risk_score")
    return (
        scores.orderBy(score.desc_nulls_last(), "patient_id")
        .limit(limit)
        .select(
            "patient_id",
            _icu_flag(threshold),
            score.alias("icu_risk_score"),
            score,
            lit(summary).alias("summary"),
            current_timestamp().alias("ts"),
        )
    )


def _risk_score(components: Column) -> Column:
    return F.round(stable_mean(components), SCORE_DECIMALS)


def _icu_flag(threshold: float = RISK_THRESHOLD) -> Column:
    return predicts_icu(col("heuristic_risk_score"), threshold).alias("icu_flag")

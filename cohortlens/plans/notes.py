"""Jobs that match incoming notes against the stored patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.clinical import DISTRIBUTION_SIZE, NUM_NEIGHBORS
from cohortlens.operators import neighborhoods
from cohortlens.operators.embedding import BATCH_SIZE, Encoder, embed
from cohortlens.operators.search import ApproximateIndex, nearest
from cohortlens.sources.inputs import read_embeddings, read_labs, read_new_notes
from cohortlens.storage.tables import Versions
from cohortlens.storage.workspace import materialize, resolve_output_folder


def note_neighbors(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return the ``k`` nearest patients for each incoming note by exact search, with each patient's note text."""
    return neighborhoods.with_neighbor_notes(
        _matches(spark, data_dir, k), read_embeddings(spark, data_dir)
    ).select(
        "note_id",
        "hit_rank",
        col("neighbor_id").alias("patient_id"),
        col("note").alias("combined_text"),
        "distance",
    )


def note_neighbor_profiles(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Aggregate each note's nearest patients into a profile of their IDs, lab averages and ICU rate."""
    hits = neighborhoods.with_neighbor_columns(
        _matches(spark, data_dir, k), read_labs(spark, data_dir)
    )
    return neighborhoods.build_neighbor_profiles(hits, "note_id")


def note_distance_distributions(
    spark: SparkSession, data_dir: str, k: int = DISTRIBUTION_SIZE
) -> DataFrame:
    """Summarize the distances from each note to its ``k`` nearest patients, to identify notes without good matches."""
    return neighborhoods.compute_distance_distributions(
        _matches(spark, data_dir, k), "note_id"
    )


def note_risk_evidence(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Compute an ICU risk score for each note, along with each neighbor's contribution to it."""
    labs = read_labs(spark, data_dir)
    hits = neighborhoods.with_neighbor_columns(_matches(spark, data_dir, k), labs)
    evidence = hits.select("note_id", "neighbor_id", "distance", "wbc", "creatinine")
    return neighborhoods.build_risk_evidence(
        evidence, neighborhoods.compute_lab_maxima(labs), "note_id"
    )


def note_icu_neighbors(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return each note's nearest neighbors among patients admitted to the ICU."""
    admitted = read_labs(spark, data_dir).filter(col("icu_admit") == 1)
    candidates = read_embeddings(spark, data_dir).join(
        admitted, "patient_id", "left_semi"
    )
    return _rename_neighbor_id(
        nearest(read_new_notes(spark, data_dir), candidates, k, query_id="note_id")
    )


def approx_note_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_index: bool = False,
) -> DataFrame:
    """Save an approximate nearest-neighbor index of the patients as ``patient_index`` and query it with the notes.

    If ``reuse_index`` is set and an index already exists, it is queried as is, without reading the patient embeddings.
    """
    index_location = resolve_output_folder(spark, output_dir) / "patient_index"
    if not (reuse_index and Versions(index_location).live()):
        ApproximateIndex.build(read_embeddings(spark, data_dir), NUM_NEIGHBORS).save(
            index_location
        )
    return _rename_neighbor_id(
        ApproximateIndex.load(index_location).search(
            read_new_notes(spark, data_dir), "note_id"
        )
    )


def text_to_similar_patients(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed the raw text of notes and patients with the same encoder, then find each note's nearest patients."""
    notes = embed(
        read_new_notes(spark, data_dir).select("note_id", "note"),
        "note",
        encoder,
        batch_size,
    )
    patients = embed(
        read_embeddings(spark, data_dir).select("patient_id", "note"),
        "note",
        encoder,
        batch_size,
    )
    return _rename_neighbor_id(
        nearest(
            materialize(notes), materialize(patients), NUM_NEIGHBORS, query_id="note_id"
        )
    )


def _matches(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    notes = read_new_notes(spark, data_dir)
    patients = read_embeddings(spark, data_dir)
    return nearest(notes, patients, k, query_id="note_id")


def _rename_neighbor_id(hits: DataFrame) -> DataFrame:
    return hits.withColumnRenamed("neighbor_id", "patient_id")

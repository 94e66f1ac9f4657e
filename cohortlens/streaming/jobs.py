"""Streaming jobs that incrementally update a live table from a stored input table and return the result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only unprocessed input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.functions.labels import binary_label_or_null
from cohortlens.operators.boosting import RiskModel, TreeSettings, fit_risk_model
from cohortlens.sources.inputs import (
    read_embeddings,
    read_labs,
    read_new_notes,
    read_outcomes,
)
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import Versions
from cohortlens.storage.workspace import resolve_output_folder
from cohortlens.streaming import tables
from cohortlens.streaming.backfill import stream_table


def stream_first_labs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's first valid lab values in ``live_first_labs`` as observations arrive."""
    location = resolve_output_folder(spark, output_dir) / "live_first_labs"
    return tables.first_labs(
        _stream_input(data_dir, "observations", location), location
    ).catch_up()


def stream_encounter_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's note and ICU label in ``live_encounter_notes`` as encounters arrive."""
    location = resolve_output_folder(spark, output_dir) / "live_encounter_notes"
    return tables.encounter_notes(
        _stream_input(data_dir, "encounters", location), location
    ).catch_up()


def stream_abnormal_labs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record in ``live_abnormal_days`` each day on which a patient had high creatinine or white cell counts."""
    location = resolve_output_folder(spark, output_dir) / "live_abnormal_days"
    return tables.stream_daily_abnormal_labs(
        _stream_input(data_dir, "observations", location), location
    ).catch_up()


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's daily confusion matrix in ``live_daily_confusion`` as scores arrive."""
    location = resolve_output_folder(spark, output_dir) / "live_daily_confusion"
    scores = _stream_input(data_dir, "outside_scores", location)
    return tables.daily_confusion(
        scores, read_outcomes(spark, data_dir), location
    ).catch_up()


def stream_embedding_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's latest note and embedding into ``live_embeddings``, and quarantine invalid lines."""
    output_folder = resolve_output_folder(spark, output_dir)
    location = output_folder / "live_embeddings"
    quarantine = output_folder / "live_embeddings_quarantine"
    return tables.stream_latest_embeddings(
        _stream_input(data_dir, "embedding_lines", location), location, quarantine
    ).catch_up()


def stream_note_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming note and write one row per note to ``live_note_alerts``."""
    location = resolve_output_folder(spark, output_dir) / "live_note_alerts"
    notes = _stream_input(data_dir, "new_notes", location)
    return tables.note_alerts(
        notes, read_embeddings(spark, data_dir), read_labs(spark, data_dir), location
    ).catch_up()


def stream_standing_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ten nearest neighbors of each query note in ``live_note_matches`` as patients arrive."""
    location = resolve_output_folder(spark, output_dir) / "live_note_matches"
    patients = _stream_input(data_dir, "patient_embeddings", location)
    return tables.stream_note_neighbors(
        patients, read_new_notes(spark, data_dir), location
    ).catch_up()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score incoming patients with the saved model ``live_risk_model`` and append to ``live_predictions``.

    The first run trains the model on the known outcomes and saves the full table's means as imputation values.
    Later runs reuse both, so all rows are scored consistently.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    location = output_folder / "live_predictions"
    model_location = output_folder / "live_risk_model"
    if not Versions(model_location).live():
        fit_risk_model(
            read_labs(spark, data_dir), binary_label_or_null(col("icu_admit")), settings
        ).save(model_location)
    patients = _stream_input(data_dir, "patient_features", location)
    return tables.stream_predictions(
        patients, RiskModel.load(model_location), location
    ).catch_up()


def _stream_input(data_dir: str, name: str, location: Location) -> DataFrame:
    return stream_table(data_dir, name, staging=location / "backlog")

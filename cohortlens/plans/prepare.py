"""End-to-end pipeline that builds features, ICU probabilities and embeddings from raw records."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.clinical import LABS
from cohortlens.concurrency import run_concurrently
from cohortlens.operators.boosting import TreeSettings
from cohortlens.operators.embedding import BATCH_SIZE, Encoder, embed
from cohortlens.operators.features import patient_features
from cohortlens.operators.targets import with_icu_target
from cohortlens.plans.models import (
    classify_target,
    export_stay_probabilities,
    score_recorded_stays,
    with_split,
)
from cohortlens.sources.discovery import RECORD_SOURCES
from cohortlens.sources.records import RecordFolder
from cohortlens.storage.files import export_csv, export_jsonl
from cohortlens.storage.tables import StoredTable, Versions
from cohortlens.storage.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)


def prepare_patients_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    batch_size: int = BATCH_SIZE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Build patient features from raw records, train two ICU classifiers, embed the text and export the results.

    Writes the ``patient_features`` and ``patient_embeddings`` tables, which the warehouse jobs can read, and the
    ``features_csv``, ``embeddings_jsonl`` and ``icu_probabilities_csv`` exports. A ``run_report`` with the input
    sizes and test accuracy is written last.

    Any of the four sources may be missing. Every output is fully overwritten, so an interrupted job is safe to
    rerun. ``settings`` configures the model whose probabilities are exported.
    """
    folder = RecordFolder(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    features = StoredTable(output / "patient_features").replace(
        patient_features(folder.records())
    )
    patients = with_split(
        with_icu_target(features.select("patient_id", *LABS, "icu_admit"))
    )

    def embed_and_export() -> DataFrame:
        labelled = features.join(patients.select("patient_id", "target"), "patient_id")
        embedded = materialize(embed(labelled, "combined_text", encoder, batch_size))
        export_csv(embedded.drop("target"), output, "features_csv")
        note = col("combined_text").alias("note")
        label = col("target").alias("icu_admit")
        export_jsonl(
            embedded.select("patient_id", note, label, "embedding"),
            output,
            "embeddings_jsonl",
        )
        StoredTable(output / "patient_embeddings").replace(
            embedded.select("patient_id", note, "embedding")
        )
        return embedded

    def score_and_export() -> DataFrame:
        scored = score_recorded_stays(patients, settings)
        export_stay_probabilities(scored, output)
        return scored

    classified, scored, embedded, input_shapes = run_concurrently(
        spark,
        lambda: classify_target(patients),
        score_and_export,
        embed_and_export,
        lambda: _get_input_shapes(folder),
    )
    accuracy_row = classified.select("test_accuracy").first()
    report = json.dumps(
        {
            "inputs": input_shapes,
            "test_accuracy": accuracy_row and accuracy_row.test_accuracy,
        }
    )
    logger.info("Prepared patients: %s", report)
    with Versions(output / "run_report").publish() as report_folder:
        (report_folder / "report.json").write_text(report)

    model_columns = ("target", "is_test", "predicted", "icu_pred_prob")
    return (
        embedded.join(
            classified.select("patient_id", "is_test", "predicted"), "patient_id"
        )
        .join(scored.select("patient_id", "icu_pred_prob"), "patient_id")
        .select(
            "patient_id",
            "combined_text",
            "icu_admit",
            *LABS,
            *model_columns,
            "embedding"
        )
    )


def _get_input_shapes(folder: RecordFolder) -> dict[str, dict[str, int] | None]:
    tables = {source.name: folder.raw(source) for source in RECORD_SOURCES}
    return {
        name: (
            None
            if table is None
            else {"rows": table.count(), "columns": len(table.columns)}
        )
        for name, table in tables.items()
    }

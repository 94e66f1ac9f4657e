"""Jobs that generate text embeddings for every registered patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.operators.embedding import (
    BATCH_SIZE,
    Encoder,
    embed,
    embed_learnt_words,
)
from cohortlens.operators.features import build_text_features
from cohortlens.providers.encoders import OnnxSentenceEncoder
from cohortlens.sources.records import RecordFolder
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import resolve_output_folder


def embed_patient_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed each patient's combined text and write ``patient_embeddings``. The default encoder uses feature hashing."""
    embeddings = embed(_read_notes(spark, data_dir), "note", encoder, batch_size)
    return StoredTable(
        resolve_output_folder(spark, output_dir) / "patient_embeddings"
    ).replace(embeddings)


def pretrained_note_embeddings(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed each patient's text with a pretrained sentence encoder and write ``semantic_embeddings``.

    The embeddings capture semantic similarity rather than word overlap. ``model_dir`` must contain the encoder in
    ONNX format, and its path is recorded in the ``encoder`` column. No model is bundled with this library.
    """
    embeddings = embed(
        _read_notes(spark, data_dir), "note", OnnxSentenceEncoder(model_dir), batch_size
    )
    table = StoredTable(
        resolve_output_folder(spark, output_dir) / "semantic_embeddings"
    )
    return table.replace(embeddings.withColumn("encoder", lit(model_dir)))


def learnt_note_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed each patient's text with word vectors trained on the notes and write ``learnt_embeddings``."""
    embeddings = embed_learnt_words(_read_notes(spark, data_dir), "note")
    return StoredTable(
        resolve_output_folder(spark, output_dir) / "learnt_embeddings"
    ).replace(embeddings)


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = RecordFolder(spark, data_dir)
    text_features = build_text_features(
        folder.registry(), folder.encounters(), folder.conditions()
    )
    return text_features.withColumnRenamed("combined_text", "note")

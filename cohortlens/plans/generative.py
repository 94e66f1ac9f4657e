"""Jobs that send prompts about patients to a text-generation provider.

Where ``provider`` is optional, it defaults to a rule-based stub whose responses have no clinical value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortlens.clinical import LABS, NUM_NEIGHBORS, SEED
from cohortlens.functions.numbers import finite_decimal
from cohortlens.functions.prompts import (
    ICU_PROMPT,
    PROMPT_SPECS,
    RISK_PROMPT,
    SUMMARY_PROMPT,
)
from cohortlens.operators import neighborhoods
from cohortlens.operators.generation import (
    RequestPolicy,
    generate_answers,
    generate_answers_resumable,
)
from cohortlens.operators.search import nearest
from cohortlens.providers.generators import Provider, offline_provider
from cohortlens.sources.inputs import read_embeddings, read_table
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize, resolve_output_folder

REPLIES_TABLE = "provider_replies"


def ai_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the three prompts for each patient without sending them. A prompt is null if any input is missing."""
    prompts = (spec.prompt().alias(f"{spec.name}_prompt") for spec in PROMPT_SPECS)
    return _read_notes_with_labs(spark, data_dir).select("patient_id", *prompts)


def ai_batch_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provider: Provider = offline_provider,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Request an ICU prediction and a risk score for each patient and write them to ``ai_triage``.

    A rerun with the same ``output_dir`` and provider sends only the requests that failed or were never attempted.
    """
    output = resolve_output_folder(spark, output_dir)
    specs = (ICU_PROMPT, RISK_PROMPT)
    answers = generate_answers_resumable(
        _read_notes_with_labs(spark, data_dir),
        specs,
        provider,
        output / REPLIES_TABLE,
        policy,
    )
    failure_flags = (
        col(f"{spec.name}_asked") & col(spec.answer_column).isNull() for spec in specs
    )
    triage = answers.withColumn(
        "failed_calls", sum(failed.cast("int") for failed in failure_flags)
    )
    return StoredTable(output / "ai_triage").replace(triage)


def ai_clinical_summaries(
    spark: SparkSession,
    data_dir: str,
    provider: Provider,
    output_dir: str | None = None,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Generate an LLM summary with next steps for each patient and write it to ``clinical_summaries``.

    A rerun with the same ``output_dir`` and provider sends only the requests that failed or were never attempted.
    """
    output = resolve_output_folder(spark, output_dir)
    answers = generate_answers_resumable(
        _read_notes_with_labs(spark, data_dir),
        [SUMMARY_PROMPT],
        provider,
        output / REPLIES_TABLE,
        policy,
    )
    status = (
        when(~col("summary_asked"), "not_asked")
        .when(col(SUMMARY_PROMPT.answer_column).isNull(), "failed")
        .otherwise("answered")
    )
    summaries = answers.select(
        "patient_id", status.alias("status"), SUMMARY_PROMPT.answer_column
    )
    return StoredTable(output / "clinical_summaries").replace(summaries)


def similar_patients_ai_review(
    spark: SparkSession,
    data_dir: str,
    provider: Provider = offline_provider,
    seed: int = SEED,
) -> DataFrame:
    """Sample one patient and send all three prompts for only that patient's ten nearest neighbors."""
    embeddings = read_embeddings(spark, data_dir)
    query = neighborhoods.sample_patients(embeddings, 1, seed).withColumnRenamed(
        "patient_id", "query_id"
    )
    hits = nearest(query, embeddings, NUM_NEIGHBORS, query_id="query_id")
    with_labs = neighborhoods.with_neighbor_columns(
        hits, _read_raw_labs(spark, data_dir)
    )
    with_notes = neighborhoods.with_neighbor_notes(with_labs, embeddings)
    matches = materialize(with_notes.withColumnRenamed("neighbor_id", "patient_id"))

    numeric_labs = {lab: finite_decimal(col(lab)) for lab in LABS}
    with_answers = matches.withColumns(numeric_labs).join(
        generate_answers(matches, PROMPT_SPECS, provider), "patient_id"
    )
    return (
        neighborhoods.with_group_averages(with_answers, "query_id")
        .orderBy("hit_rank")
        .select(
            "patient_id",
            col("note").alias("combined_text"),
            *LABS,
            *neighborhoods.LAB_AVG_COLUMNS.values(),
            *(spec.answer_column for spec in PROMPT_SPECS),
            "distance",
        )
    )


def _read_raw_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unparsed lab values, since non-numeric results such as ``<0.1`` are still meaningful in a prompt."""
    return read_table(spark, data_dir, "patient_features").select("patient_id", *LABS)


def _read_notes_with_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = read_embeddings(spark, data_dir).select("patient_id", "note")
    return notes.join(_read_raw_labs(spark, data_dir), "patient_id", "left")

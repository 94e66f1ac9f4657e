"""Batch inference over per-patient prompts using a text-generation provider.

Inputs have one row per patient_id and the columns referenced by the prompt templates. Null prompts are never
sent, and a failed call produces a null answer instead of failing the job. Outputs have one row per patient_id,
with a ``<name>_asked`` flag and an answer column for each prompt spec.
"""

import math
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from cohortlens.functions.prompts import PromptSpec
from cohortlens.operators.joins import salted_join
from cohortlens.providers.generators import (
    GenerationSettings,
    Provider,
    get_provider_name,
)
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import materialize, resolve_output_folder

_REPLY_SCHEMA = "request_key string, question string, reply string, error string"


@dataclass(frozen=True)
class RequestPolicy:
    """Retry, concurrency and batch size settings for provider calls. The backoff doubles after each failure."""

    attempts: int = 3
    pause_seconds: float = 0.2
    calls_per_task: int = 4
    prompts_per_instalment: int = 50_000


def generate_answers(
    patients: DataFrame,
    specs: Sequence[PromptSpec],
    provider: Provider,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Generate answers for a small set of patients. Calls the provider eagerly and does not store replies for reuse."""
    requests = _build_requests(patients, specs, get_provider_name(provider))
    replies = materialize(
        _send_requests(_distinct_prompts(requests), specs, provider, policy)
    )
    return _pivot_replies_by_patient(
        requests, requests.drop("question").join(replies, "request_key"), specs
    )


def generate_answers_resumable(
    patients: DataFrame,
    specs: Sequence[PromptSpec],
    provider: Provider,
    cache_location: Location,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Generate answers for any number of patients, caching every reply in a table at ``cache_location``.

    Identical prompts are deduplicated. Replies are upserted in batches, and a rerun sends only the prompts that
    have no valid answer yet. The cache key includes ``get_provider_name(provider)``, so providers can share a table.
    """
    table = StoredTable(cache_location, ["request_key"])
    provider_name = get_provider_name(provider)
    requests = materialize(_build_requests(patients, specs, provider_name))
    pending = _distinct_prompts(requests)
    if table.exists():
        is_valid = array_contains(
            array(*(_parse_answer(spec).isNotNull() for spec in specs)), True
        )
        pending = pending.join(
            table.read().filter(is_valid), "request_key", "left_anti"
        )

    for batch in _iter_batches(materialize(pending), policy.prompts_per_instalment):
        table.upsert(
            _send_requests(batch, specs, provider, policy).withColumn(
                "provider", lit(provider_name)
            )
        )
    request_keys = requests.select("patient_id", "request_key").dropna()
    return _pivot_replies_by_patient(
        requests, salted_join(request_keys, table.read(), ["request_key"]), specs
    )


def _build_requests(
    patients: DataFrame, specs: Sequence[PromptSpec], provider_name: str
) -> DataFrame:
    """Build one request per patient and prompt spec. ``request_key`` is null when the prompt is null."""
    prompts = (
        struct(
            lit(spec.name).alias("question"),
            lit(repr((provider_name, spec.settings))).alias("settings"),
            spec.prompt().alias("prompt"),
        )
        for spec in specs
    )
    request_key = sha2(concat("question", "settings", "prompt"), 256).alias(
        "request_key"
    )
    requests = patients.select("patient_id", inline(array(*prompts)))
    return requests.select("patient_id", "question", "prompt", request_key)


def _distinct_prompts(requests: DataFrame) -> DataFrame:
    return requests.drop("patient_id").dropna().distinct()


def _iter_batches(pending: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split ``pending`` into batches of about ``batch_size`` rows, each repartitioned across the whole cluster."""
    spark = pending.sparkSession
    num_batches = math.ceil(pending.count() / batch_size)
    batches = [pending]
    if num_batches > 1:
        # Write one partition per batch so that each batch scans only its own prompts.
        folder = resolve_output_folder(spark, None)
        batch_id = pmod(xxhash64("request_key"), num_batches)
        pending.withColumn("part", batch_id).repartition("part").write.partitionBy(
            "part"
        ).parquet(folder.path)
        reader = spark.read.schema(pending.schema)
        batches = (
            reader.parquet((folder / name).path)
            for name in folder.names()
            if name.startswith("part=")
        )
    return (
        batch.repartition(spark.sparkContext.defaultParallelism, "request_key")
        for batch in batches
    )


def _send_requests(
    requests: DataFrame,
    specs: Sequence[PromptSpec],
    provider: Provider,
    policy: RequestPolicy,
) -> DataFrame:
    settings = {spec.name: spec.settings for spec in specs}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.calls_per_task) as pool:
            for batch in batches:
                results = pool.map(
                    lambda spec_name, prompt: _call_with_retries(
                        provider, prompt, settings[spec_name], policy
                    ),
                    batch["question"].to_pylist(),
                    batch["prompt"].to_pylist(),
                )
                replies, errors = (
                    pa.array(values, pa.string()) for values in zip(*results)
                )
                key_columns = batch.select(["request_key", "question"])
                yield key_columns.append_column("reply", replies).append_column(
                    "error", errors
                )

    return requests.mapInArrow(process_partition, _REPLY_SCHEMA)


def _call_with_retries(
    provider: Provider, prompt: str, settings: GenerationSettings, policy: RequestPolicy
) -> tuple[str | None, str | None]:
    """Return (reply, None) on success, or (None, last error) if all attempts fail. Providers may raise any exception."""
    error = None
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.pause_seconds * 2 ** (attempt - 1))
        try:
            reply = provider(prompt, settings)
        except Exception as exc:
            error = repr(exc)
        else:
            return (
                None
                if reply is None
                else str(reply).strip().encode(errors="replace").decode()
            ), None
    return None, error


def _parse_answer(spec: PromptSpec) -> Column:
    return when(col("question") == spec.name, spec.answer(col("reply")))


def _pivot_replies_by_patient(
    requests: DataFrame, replies: DataFrame, specs: Sequence[PromptSpec]
) -> DataFrame:
    """Pivot replies to one row per patient, including patients in ``requests`` whose prompts were all null."""
    asked_flags = (
        (count_if(col("question") == spec.name) > 0).alias(f"{spec.name}_asked")
        for spec in specs
    )
    answers = (F.max(_parse_answer(spec)).alias(spec.answer_column) for spec in specs)
    combined_df = replies.unionByName(
        requests.select("patient_id"), allowMissingColumns=True
    )
    return combined_df.groupBy("patient_id").agg(*asked_flags, *answers)

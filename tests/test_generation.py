"""Tests for LLM provider requests, response caching, and failure handling. All responses are mocked."""

import io
import json
import uuid
from pathlib import Path

import pytest

from cohortlens.functions.prompts import SUMMARY_PROMPT
from cohortlens.operators.generation import RequestPolicy, generate_answers_resumable
from cohortlens.plans import generative, generative_sql, neighbors_sql
from cohortlens.providers.generators import (
    GenerationSettings,
    HostedProvider,
    offline_provider,
)
from cohortlens.storage.tables import StoredTable
from tests.support import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_inputs,
)

NO_RETRIES = RequestPolicy(attempts=1)
LAB_TEXTS = {"wbc": "1", "hemoglobin": "", "creatinine": "3"}


@pytest.fixture
def call_log(tmp_path) -> Path:
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def logged(call_log: Path, provider=offline_provider, name="logged"):
    """Wrap ``provider`` to log each call to its own file, since calls run in separate worker processes."""

    def wrapper(prompt, settings):
        (call_log / uuid.uuid4().hex).write_text(
            json.dumps([prompt, settings.temperature, settings.max_output_tokens])
        )
        return provider(prompt, settings)

    wrapper.name = name
    return wrapper


def calls(call_log: Path) -> list[tuple]:
    return sorted(tuple(json.loads(file.read_text())) for file in call_log.iterdir())


def get_triage_prompts(data_dir: str) -> list[str]:
    rows = collect_rows(run_sql(data_dir, generative_sql.AI_PROMPTS))
    return sorted(
        {row[name] for row in rows for name in ("icu_prompt", "risk_prompt")} - {None}
    )


def test_triage_sends_each_distinct_non_null_prompt_once(spark, call_log):
    data_dir = get_sample_data_dir("sf0.01")
    triage = rows_by_key(
        generative.ai_batch_triage(spark, data_dir, provider=logged(call_log)),
        "patient_id",
    )
    prompts = rows_by_key(run_sql(data_dir, generative_sql.AI_PROMPTS), "patient_id")

    assert calls(call_log) == [
        (prompt, 0.0, None) for prompt in get_triage_prompts(data_dir)
    ]
    assert triage.keys() == prompts.keys()
    for patient_id, row in triage.items():
        assert (
            row["icu_asked"]
            == (prompts[patient_id]["icu_prompt"] is not None)
            == (row["needs_icu_bool"] is not None)
        )
        assert row["risk_asked"] == (prompts[patient_id]["risk_prompt"] is not None)
        assert row["risk_asked"] == (row["ai_icu_risk_score"] is not None)
        assert row["failed_calls"] == 0


def test_rerun_retries_only_failed_calls_and_invalid_responses(
    spark, scratch, tmp_path, call_log
):
    notes_by_patient = {
        "a": "fine",
        "copy of a": "fine",
        "b": "timeout",
        "c": "rambling",
    }
    data_dir = write_inputs(
        tmp_path / "data",
        patient_embeddings=[
            {"patient_id": patient_id, "note": note}
            for patient_id, note in notes_by_patient.items()
        ],
        patient_features=[
            {"patient_id": patient_id, **LAB_TEXTS} for patient_id in notes_by_patient
        ],
    )

    def flaky_provider(prompt, settings):
        if "timeout" in prompt:
            raise TimeoutError
        return (
            1.5
            if "rambling" in prompt and "score" in prompt
            else offline_provider(prompt, settings)
        )

    flaky_provider.name = "logged"
    first_run_df = generative.ai_batch_triage(
        spark, data_dir, scratch.path, flaky_provider, NO_RETRIES
    )
    assert dict(first_run_df.select("patient_id", "failed_calls").collect()) == {
        "a": 0,
        "copy of a": 0,
        "b": 2,
        "c": 1,
    }

    second_run_df = generative.ai_batch_triage(
        spark, data_dir, scratch.path, logged(call_log), NO_RETRIES
    )
    assert len(calls(call_log)) == 3
    assert {row.failed_calls for row in second_run_df.collect()} == {0}


def test_interrupted_run_resumes_after_completed_batches(
    spark, awkward, scratch, call_log, monkeypatch
):
    policy = RequestPolicy(prompts_per_instalment=40)
    original_upsert = StoredTable.upsert

    def upsert_once_then_interrupt(table, df):
        if table.exists():
            raise KeyboardInterrupt
        original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", upsert_once_then_interrupt)
        generative.ai_batch_triage(
            spark, awkward, scratch.path, logged(call_log), policy
        )
    assert 0 < len(calls(call_log)) < len(get_triage_prompts(awkward))

    triage_df = generative.ai_batch_triage(
        spark, awkward, scratch.path, logged(call_log), policy
    )
    assert [prompt for prompt, *_ in calls(call_log)] == get_triage_prompts(awkward)
    assert {row.failed_calls for row in triage_df.collect()} == {0}


def test_response_cache_is_isolated_per_provider(spark, awkward, scratch, call_log):
    def collect_summaries(provider) -> set[str]:
        summaries_df = generative.ai_clinical_summaries(
            spark, awkward, provider, scratch.path
        ).dropna()
        return {row.clinical_summary for row in summaries_df.collect()}

    def make_stub_provider(response: str):
        return lambda prompt, settings: response

    assert collect_summaries(logged(call_log, make_stub_provider("first"))) == {"first"}
    initial_calls = calls(call_log)
    assert collect_summaries(make_stub_provider("second")) == {
        "second"
    } and collect_summaries(make_stub_provider("third")) == {"third"}
    assert (
        collect_summaries(logged(call_log, make_stub_provider("first"))) == {"first"}
        and calls(call_log) == initial_calls
    )
    provider_counts_df = (
        StoredTable(scratch / "provider_replies").read().groupBy("provider").count()
    )
    assert [row["count"] for row in provider_counts_df.collect()] == [
        len(initial_calls)
    ] * 3


def test_batch_size_stays_bounded_with_many_batches(spark, scratch, monkeypatch):
    batches, original_upsert = [], StoredTable.upsert

    def upsert_first_batch_only(table, df):
        batches.append(df)
        if len(batches) == 1:
            original_upsert(table, df)

    monkeypatch.setattr(StoredTable, "upsert", upsert_first_batch_only)
    patients_df = spark.range(800).selectExpr(
        *(f"string(id) {name}" for name in ("patient_id", "note", *LAB_TEXTS))
    )
    generate_answers_resumable(
        patients_df,
        [SUMMARY_PROMPT],
        offline_provider,
        scratch,
        RequestPolicy(prompts_per_instalment=10),
    )
    assert len(batches) == 80 and batches[-1].count() < 25


def test_failed_call_is_retried(spark, tmp_path, call_log):
    data_dir = write_inputs(
        tmp_path / "data",
        patient_embeddings=[
            {"patient_id": "a", "note": ""},
            {"patient_id": "no labs", "note": "x"},
        ],
        patient_features=[{"patient_id": "a", **LAB_TEXTS}],
    )

    def fail_twice_then_succeed(prompt, settings):
        if len(list(call_log.iterdir())) < 3:
            raise ConnectionError
        return " All well.\n"

    summaries_df = generative.ai_clinical_summaries(
        spark, data_dir, provider=logged(call_log, fail_twice_then_succeed)
    )
    assert sorted(map(tuple, summaries_df.collect())) == [
        ("a", "answered", "All well."),
        ("no labs", "not_asked", None),
    ]


def test_review_sends_prompts_only_for_hits_with_per_prompt_settings(spark, call_log):
    data_dir = get_sample_data_dir("sf0.01")
    review_df = generative.similar_patients_ai_review(spark, data_dir, logged(call_log))
    answer_cols = {
        "icu_prompt": "needs_icu_bool",
        "risk_prompt": "ai_icu_risk_score",
        "summary_prompt": "clinical_summary",
    }
    reference_sql = neighbors_sql.SIMILAR_PATIENTS.replace(
        "ORDER BY id LIMIT 1", "ORDER BY md5(id || '|42') LIMIT 1"
    )
    assert_same_rows(
        review_df.drop(*answer_cols.values()),
        run_sql(data_dir, reference_sql).drop("neighbor_count"),
    )

    prompts = rows_by_key(run_sql(data_dir, generative_sql.AI_PROMPTS), "patient_id")
    expected_calls = set()
    for hit in collect_rows(review_df):
        for prompt_col, answer_col in answer_cols.items():
            prompt = prompts[hit["patient_id"]][prompt_col]
            assert (hit[answer_col] is None) == (prompt is None)
            if prompt is not None:
                expected_calls.add(
                    (prompt, 0.2, 256)
                    if prompt_col == "summary_prompt"
                    else (prompt, 0.0, None)
                )
    assert calls(call_log) == sorted(expected_calls)


def test_hosted_provider_sends_prompt_settings_and_auth_token(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "Stable."}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    monkeypatch.setenv("EXAMPLE_TOKEN", "made-up-token")
    provider = HostedProvider(
        "https://models.invalid/chat", "some-model", token_variable="EXAMPLE_TOKEN"
    )

    assert provider("How is it?", GenerationSettings("text", 0.2, 256)) == "Stable."
    body = json.loads(sent_requests[0].data)
    assert (
        body["temperature"],
        body["max_tokens"],
        body["messages"][-1]["content"],
    ) == (0.2, 256, "How is it?")
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"

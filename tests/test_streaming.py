"""Tests that streaming jobs handle restarts, replayed batches and late-arriving rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.clinical import LABS
from cohortlens.storage.tables import StoredTable
from cohortlens.streaming import jobs, jobs_sql, live, tables
from cohortlens.streaming.backfill import stream_table
from tests.awkward_tables import JSONL_CASES
from tests.support import (
    assert_same_rows,
    rows_by_key,
    make_input_table,
    read_input,
    run_sql,
    write_inputs,
)


def append_input_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table stored as a directory."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_input_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@pytest.fixture
def crash_after_second_batch(monkeypatch) -> list[int]:
    """Fail the stream once, after its second batch is written but not yet checkpointed. Return the written batch IDs."""
    written_batch_ids = []
    original_from_batches = live.from_batches

    def from_batches_with_crash(stream, table, write, *args):
        def write_and_crash(batch, batch_id):
            write(batch, batch_id)
            written_batch_ids.append(batch_id)
            if len(written_batch_ids) == 2:
                raise RuntimeError("power cut")

        return original_from_batches(stream, table, write_and_crash, *args)

    monkeypatch.setattr(live, "from_batches", from_batches_with_crash)
    return written_batch_ids


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_first_labs,
        jobs.stream_encounter_notes,
        jobs.stream_abnormal_labs,
        jobs.stream_daily_confusion,
        jobs.stream_embedding_upsert,
        jobs.stream_note_alerts,
        jobs.stream_standing_neighbors,
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward, scratch, crash_after_second_batch, job
):
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, awkward, scratch.path)
    resumed_df = job(spark, awkward, scratch.path)

    assert crash_after_second_batch == [0, 1, 1, 2]
    assert_same_rows(
        resumed_df, run_sql(awkward, getattr(jobs_sql, job.__name__.upper()))
    )
    if job is jobs.stream_embedding_upsert:
        quarantined = rows_by_key(
            StoredTable(scratch / "live_embeddings_quarantine").read(), "line_no"
        )
        assert len(quarantined) == sum(reason is not None for _, reason in JSONL_CASES)


def test_late_arriving_encounters_are_ordered_correctly_in_notes(
    spark, awkward, scratch, tmp_path
):
    data_dir = tmp_path / "arrivals"
    (data_dir / "encounters.parquet").mkdir(parents=True)
    assert jobs.stream_encounter_notes(spark, str(data_dir), scratch.path).count() == 0

    rows = sorted(read_input(awkward, "encounters"), key=lambda row: row["line_no"])
    for batch in (rows[40:], rows[:40]):
        append_input_file(data_dir, "encounters", batch)
        notes = jobs.stream_encounter_notes(spark, str(data_dir), scratch.path)
    assert_same_rows(notes, run_sql(awkward, jobs_sql.STREAM_ENCOUNTER_NOTES))


def test_running_stream_picks_up_new_files(spark, scratch, tmp_path):
    observation = {"patient": "a", "description": "WBC"}
    append_input_file(
        tmp_path, "observations", [{**observation, "line_no": 5, "value": "9"}]
    )
    table = tables.first_labs(
        stream_table(str(tmp_path), "observations", scratch / "backlog"), scratch
    )
    query = table.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert tuple(table.read().first()) == ("a", "WBC", 5, 9.0, 1)
        # Write to a staging path and hard-link it in, so the stream never reads a partially written file.
        pq.write_table(
            make_input_table(
                "observations", [{**observation, "line_no": 2, "value": "4"}]
            ),
            tmp_path / "late",
        )
        (tmp_path / "observations.parquet" / "late.parquet").hardlink_to(
            tmp_path / "late"
        )
        for _ in range(2):
            # The first call may return after a poll that started just before the file appeared.
            query.processAllAvailable()
        assert tuple(table.read().first()) == ("a", "WBC", 2, 4.0, 2)
    finally:
        query.stop()


def test_stream_raises_when_source_file_is_overwritten(spark, scratch, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", encounters=[{"line_no": 1, "patient": "a"}]
    )
    jobs.stream_encounter_notes(spark, data_dir, scratch.path)
    write_inputs(
        tmp_path / "data", encounters=[{"line_no": 2, "patient": "someone else"}]
    )
    with pytest.raises(ValueError, match="has changed since this stream began"):
        jobs.stream_encounter_notes(spark, data_dir, scratch.path)

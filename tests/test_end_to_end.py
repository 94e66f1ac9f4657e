"""Tests for end-to-end pipelines, their persisted outputs, and the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, from_json

from cohortlens import cli
from cohortlens.clinical import LABS
from cohortlens.plans import prepare, records_sql
from cohortlens.storage.csv_reader import read_csv
from cohortlens.storage.filesystem import Location
from cohortlens.storage.journal import RunJournal
from cohortlens.storage.tables import StoredTable, Versions
from tests.support import (
    assert_same_rows,
    read_input,
    roc_auc,
    run_sql,
    get_sample_data_dir,
    write_inputs,
)


def test_prepare_patients_without_conditions_table(spark, scratch, tmp_path):
    tables = {
        name: read_input(get_sample_data_dir("sf0.01"), name)
        for name in ("patients", "encounters", "observations")
    }
    stale_part_file = Path(
        scratch.path, "features_csv", "part-00099-of-a-stopped-run.csv"
    )
    stale_part_file.parent.mkdir(parents=True)
    stale_part_file.write_text("patient_id\nhalf written")

    patients_df = prepare.prepare_patients_end_to_end(
        spark, write_inputs(tmp_path / "data", **tables), scratch.path
    )

    expected_features = run_sql(
        write_inputs(tmp_path / "all", **tables, conditions=[]),
        records_sql.BUILD_PATIENT_FEATURES,
    )
    common_cols = ["patient_id", "combined_text", "icu_admit", *LABS]
    assert_same_rows(
        patients_df.select(common_cols), expected_features.select(common_cols)
    )

    col_types = {"icu_admit": "int", **dict.fromkeys(LABS, "double")}
    csv_df = read_csv(scratch / "features_csv").withColumns(
        {name: col(name).cast(col_types[name]) for name in col_types}
    )
    csv_df = csv_df.select(
        *common_cols, from_json("embedding", "array<double>").alias("embedding")
    ).fillna("")
    assert_same_rows(csv_df, patients_df.select(*common_cols, "embedding"))
    jsonl_df = spark.read.json((scratch / "embeddings_jsonl").path)
    assert_same_rows(
        jsonl_df,
        patients_df.selectExpr(
            "embedding", "target icu_admit", "combined_text note", "patient_id"
        ),
    )
    probabilities_df = read_csv(
        scratch / "icu_probabilities_csv", "patient_id string, icu_pred_prob double"
    )
    assert_same_rows(
        probabilities_df, patients_df.select("patient_id", "icu_pred_prob")
    )

    pdf = patients_df.toPandas()
    report = json.loads(
        (Versions(scratch / "run_report").live()[0] / "report.json").read_text()
    )
    assert report["inputs"]["conditions"] is None
    assert report["inputs"]["patients"] == {
        "rows": len(tables["patients"]),
        "columns": 6,
    }
    assert report["test_accuracy"] == pytest.approx(
        (pdf.predicted == pdf.target)[pdf.is_test].mean()
    )
    assert roc_auc(pdf.target[~pdf.is_test], pdf.icu_pred_prob[~pdf.is_test]) >= 0.75


def test_interrupted_run_restarts_when_input_changes(spark, scratch, tmp_path):
    input_path = tmp_path / "input"
    processed_inputs = []

    def stage():
        processed_inputs.append(input_path.read_text())

    input_path.write_text("old")
    for _ in range(2):
        RunJournal(scratch, [Location(spark, str(input_path))]).run(stage)
    input_path.write_text("newer")
    RunJournal(scratch, [Location(spark, str(input_path))]).run(stage)
    assert processed_inputs == ["old", "newer"]


def test_cli_passes_options_and_writes_result_table(spark, awkward, scratch, capsys):
    cli.main(
        ["query_panel_sample", awkward, "--size", "3", "--result-table", scratch.path]
    )
    assert "draw_no" in capsys.readouterr().out
    assert StoredTable(scratch).read().count() == 3


def test_cli_imports_provider_by_name():
    args = cli.build_parser().parse_args(
        ["ai_batch_triage", "data", "--provider", "json:dumps"]
    )
    assert args.provider is json.dumps and args.output_dir is None


@pytest.mark.parametrize("job", ["ai_clinical_summaries", "pretrained_note_embeddings"])
def test_cli_exits_when_required_external_model_is_missing(job):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "data"])

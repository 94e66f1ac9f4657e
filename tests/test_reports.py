"""Tests for reports on small synthetic tables, checked against hand-computed results."""

import json
from datetime import datetime

import pytest

from cohortlens.plans import cohorts, cohorts_sql, scores, sites
from tests.support import (
    assert_same_rows,
    rows_by_key,
    run_sql,
    get_sample_data_dir,
    vector,
    write_inputs,
)


def make_json_line(patient_id: str, *leading_values: float, **fields: object) -> str:
    return json.dumps(
        {"patient_id": patient_id, "embedding": vector(*leading_values), **fields}
    )


def test_delivery_report_counts_every_data_line_by_status(spark, tmp_path):
    files = {
        ("a", "encounters.csv"): ["PATIENT,DESCRIPTION", "1,x", "2,x", ",x", "3,x,y"],
        ("a", "Encounters.csv"): ["PATIENT", "1", "2", "3"],
        ("a", "readme.txt"): ["hello", "there"],
        ("a", "patients.csv"): ["Id"],
        ("b", "patients.csv"): ["Id", "1", "2", "3,4"],
        ("b", "observations.csv"): ["SUBJECT", "1"],
    }
    lines = [
        {"folder": site, "file_name": name, "line": line}
        for site, name in files
        for line in files[site, name]
    ]
    data_dir = write_inputs(
        tmp_path,
        export_lines=[
            {"line_no": line_no, **line} for line_no, line in enumerate(lines)
        ],
    )
    report = rows_by_key(
        sites.site_delivery_report(spark, data_dir), "folder", "file_name"
    )
    line_counts = {
        file_key: {name: n for name, n in row.items() if "_lines" in name and n}
        for file_key, row in report.items()
    }
    assert line_counts == {
        ("a", "encounters.csv"): {
            "ok_lines": 2,
            "no_patient_lines": 1,
            "malformed_lines": 1,
        },
        ("a", "Encounters.csv"): {"shadowed_lines": 3},
        ("a", "readme.txt"): {"unrecognised_lines": 1},
        ("a", "patients.csv"): {},
        ("b", "patients.csv"): {"site_rejected_lines": 2, "malformed_lines": 1},
        ("b", "observations.csv"): {"no_id_column_lines": 1},
    }


def test_score_calibration_uses_ten_equal_width_bins(spark, tmp_path):
    cases = [(0.0, 0), (0.05, 1), (0.3, 0), (0.9, 1), (1.0, 1), (0.5, None), (None, 1)]
    score_metadata = {"model_name": "tool", "scored_ts": datetime(2024, 12, 1)}
    data_dir = write_inputs(
        tmp_path,
        patient_features=[
            {"patient_id": str(i), "icu_admit": label}
            for i, (_, label) in enumerate(cases)
        ],
        outside_scores=[
            {"patient_id": str(i), "prob": prob, **score_metadata}
            for i, (prob, _) in enumerate(cases)
        ],
    )
    assert sorted(map(tuple, scores.score_calibration(spark, data_dir).collect())) == [
        ("tool", 0, 2, 0.025, 0.5),
        ("tool", 3, 1, 0.3, 0.0),
        ("tool", 9, 2, 0.95, 1.0),
    ]


@pytest.mark.parametrize(
    "name", ["rare_pattern_cohorts", "rare_cohort_members", "rare_pattern_components"]
)
def test_cohort_reports_accept_custom_rare_pattern(spark, name):
    expected = run_sql(
        get_sample_data_dir("sf0.01"),
        getattr(cohorts_sql, name.upper()).replace("creatinine > 2", "wbc > 12"),
    )
    assert_same_rows(
        getattr(cohorts, name)(
            spark, get_sample_data_dir("sf0.01"), pattern="wbc > 12"
        ),
        expected,
    )

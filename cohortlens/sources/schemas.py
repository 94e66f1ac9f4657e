"""Explicit input table schemas for CSV and streaming readers, which must not rely on schema inference."""

SCHEMAS = {
    "patients": "id string, birthdate date, deathdate date, gender string, city string, zip string",
    "encounters": (
        "line_no bigint, id string, start_ts timestamp_ntz, stop_ts timestamp_ntz, patient string, "
        "encounterclass string, code string, description string, reasoncode string, reasondescription string"
    ),
    "observations": (
        "line_no bigint, observed_ts timestamp_ntz, patient string, encounter string, category string, "
        "code string, description string, value string, units string"
    ),
    "conditions": (
        "line_no bigint, onset_date date, end_date date, patient string, encounter string, code string, "
        "description string"
    ),
    "export_lines": "line_no bigint, folder string, file_name string, line string",
    "patient_features": "patient_id string, wbc string, hemoglobin string, creatinine string, icu_admit bigint",
    "patient_embeddings": "patient_id string, note string, embedding array<float>",
    "embedding_lines": "line_no bigint, line string",
    "outside_scores": "patient_id string, model_name string, prob double, scored_ts timestamp_ntz",
    "new_notes": "note_id bigint, received_ts timestamp_ntz, note string, embedding array<float>",
}

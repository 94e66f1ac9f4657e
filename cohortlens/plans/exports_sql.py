"""DuckDB definitions of the jobs in ``exports``, giving the rows expected when the exported files are read back."""

from cohortlens.plans.shared_sql import LABS_CTE, SEARCHABLE_CTE

EXPORT_FEATURES_CSV = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE}
SELECT labs.*, coalesce(patient_embeddings.note, '') AS combined_text, vector AS embedding
FROM labs LEFT JOIN patient_embeddings USING (patient_id) LEFT JOIN searchable ON id = patient_id"""

EXPORT_EMBEDDINGS_JSONL = f"""WITH {SEARCHABLE_CTE}
SELECT id AS patient_id, coalesce(note, '') AS note, coalesce(icu_admit, 0) AS icu_admit, vector AS embedding
FROM searchable LEFT JOIN patient_features ON id = patient_features.patient_id"""

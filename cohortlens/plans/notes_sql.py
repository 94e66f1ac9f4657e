"""DuckDB definitions of the jobs in ``notes``."""

from cohortlens.plans.neighbors_sql import DISTRIBUTION_COLUMNS
from cohortlens.plans.shared_sql import (
    LABS_CTE,
    NOTES_CTE,
    RISK_CTE,
    SEARCHABLE_CTE,
    hits,
)

NOTE_NEIGHBORS = f"""WITH {SEARCHABLE_CTE}, {NOTES_CTE}, {hits("notes", 10)}
SELECT query_id AS note_id, hit_rank, id AS patient_id, note AS combined_text, distance
FROM hits JOIN searchable ON id = neighbor_id"""

NOTE_NEIGHBOR_PROFILES = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE}, {NOTES_CTE}, {hits("notes", 10)}
SELECT query_id AS note_id, list(neighbor_id ORDER BY hit_rank) AS neighbor_ids, count(*) AS neighbor_count,
       avg(wbc) AS neighbor_wbc_avg, avg(hemoglobin) AS neighbor_hb_avg, avg(creatinine) AS neighbor_creatinine_avg,
       avg(icu_admit) FILTER (icu_admit IN (0, 1)) AS neighbor_icu_share
FROM hits LEFT JOIN labs ON patient_id = neighbor_id GROUP BY query_id"""

NOTE_DISTANCE_DISTRIBUTIONS = f"""WITH {SEARCHABLE_CTE}, {NOTES_CTE}, {hits("notes", 100)}
SELECT query_id AS note_id, {DISTRIBUTION_COLUMNS} FROM hits GROUP BY query_id"""

NOTE_RISK_EVIDENCE = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE}, {NOTES_CTE}, {hits("notes", 10)}, {RISK_CTE}
SELECT query_id AS note_id, neighbor_id, distance, wbc, creatinine, component, score AS heuristic_risk_score,
       score >= 0.5 AS icu_flag
FROM components JOIN risk USING (query_id)"""

NOTE_ICU_NEIGHBORS = f"""WITH {SEARCHABLE_CTE}, {NOTES_CTE},
admitted AS (SELECT id, vector FROM searchable JOIN patient_features ON patient_id = id WHERE icu_admit = 1),
{hits("notes", 10, base="admitted")}
SELECT query_id AS note_id, hit_rank, neighbor_id AS patient_id, distance FROM hits"""

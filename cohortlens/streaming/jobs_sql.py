"""DuckDB reference queries for the expected output of the streams in ``jobs`` once all input is processed."""

from cohortlens.plans.loading_sql import ACCEPTED_LINES_CTE
from cohortlens.plans.notes_sql import NOTE_NEIGHBORS
from cohortlens.plans.records_sql import ENCOUNTER_NOTES
from cohortlens.plans.scores_sql import TOOL_CONFUSION_COLUMNS
from cohortlens.plans.shared_sql import (
    LABS_CTE,
    NOTES_CTE,
    RISK_CTE,
    SEARCHABLE_CTE,
    hits,
    number,
)

STREAM_FIRST_LABS = f"""
SELECT patient AS patient_id, description AS lab, min(line_no) AS first_line_no,
       arg_min(number, line_no) AS first_number, count(*) AS reading_count
FROM (SELECT *, {number("value")} AS number FROM observations)
WHERE patient IS NOT NULL AND description IN ('WBC', 'Hemoglobin', 'Creatinine') AND number IS NOT NULL
GROUP BY ALL"""

STREAM_ENCOUNTER_NOTES = ENCOUNTER_NOTES

STREAM_ABNORMAL_LABS = f"""
SELECT patient AS patient_id, description AS lab, CAST(observed_ts AS DATE) AS observed_date,
       count(*) AS reading_count, max(number) AS peak_value
FROM (SELECT DISTINCT patient, description, observed_ts, {number("value")} AS number FROM observations)
WHERE patient IS NOT NULL AND observed_ts IS NOT NULL
  AND number > CASE description WHEN 'Creatinine' THEN 2 WHEN 'WBC' THEN 12 END
GROUP BY ALL"""

STREAM_DAILY_CONFUSION = f"""
SELECT model_name, CAST(scored_ts AS DATE) AS scored_date, {TOOL_CONFUSION_COLUMNS}
FROM outside_scores JOIN patient_features USING (patient_id)
WHERE model_name IS NOT NULL AND scored_ts IS NOT NULL AND icu_admit IS NOT NULL GROUP BY ALL"""

STREAM_EMBEDDING_UPSERT = f"""WITH {ACCEPTED_LINES_CTE}
SELECT patient_id, line_no, note, icu_admit, embedding, count(*) OVER (PARTITION BY patient_id) AS delivery_count
FROM accepted QUALIFY line_no = max(line_no) OVER (PARTITION BY patient_id)"""

STREAM_NOTE_ALERTS = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE}, {NOTES_CTE}, {hits("notes", 10)}, {RISK_CTE}
SELECT query_id AS note_id, score AS heuristic_risk_score, score >= 0.5 AS icu_flag, nearest_id FROM risk"""

STREAM_STANDING_NEIGHBORS = f"SELECT * EXCLUDE (combined_text) FROM ({NOTE_NEIGHBORS})"

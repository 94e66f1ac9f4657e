"""DuckDB reference query for the job in ``refresh``. Computes all scores in full, before and after the upsert."""

from cohortlens.plans.loading_sql import UPSERT_EMBEDDINGS
from cohortlens.plans.risk_sql import EXACT_RISK_SCORES

REFRESH_ALERTS_AFTER_DELIVERY = f"""WITH merged AS MATERIALIZED ({UPSERT_EMBEDDINGS}),
earlier AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, patient_id) <= 500 AS listed
    FROM ({EXACT_RISK_SCORES})),
later AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, patient_id) <= 500 AS listed
    FROM ({EXACT_RISK_SCORES.replace("FROM patient_embeddings", "FROM merged")}))
SELECT patient_id,
       CASE WHEN NOT later.listed THEN 'left' WHEN earlier.listed THEN 'stayed' ELSE 'entered' END AS status,
       earlier.score AS old_score, later.score AS new_score, later.score >= 0.5 AS icu_flag,
       line_no IS NOT NULL AS delivered
FROM later LEFT JOIN earlier USING (patient_id) JOIN merged USING (patient_id) WHERE earlier.listed OR later.listed"""

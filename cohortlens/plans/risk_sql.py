"""DuckDB reference queries for the jobs in ``risk``."""

from cohortlens.plans.shared_sql import (
    LABS_CTE,
    RISK_CTE,
    ROC_AUC,
    SEARCHABLE_CTE,
    confusion_matrix_sql,
    hits,
)

_RISK_SCORES_CTE = f"{LABS_CTE}, {SEARCHABLE_CTE}, {hits('searchable', 10)}, {RISK_CTE}"

_ALERTS_CTE = "alerts AS (SELECT query_id AS patient_id, score FROM risk ORDER BY score DESC NULLS LAST, 1 LIMIT 500)"

_IMPUTED_LAB_COLUMNS = """coalesce(wbc, avg(wbc) OVER (), 0) AS wbc, coalesce(hemoglobin, avg(hemoglobin) OVER (), 0) AS hemoglobin,
    coalesce(creatinine, avg(creatinine) OVER (), 0) AS creatinine"""

EXACT_RISK_SCORES = (
    f"WITH {_RISK_SCORES_CTE} SELECT query_id AS patient_id, score FROM risk"
)

# Omits the ``ts`` column, which holds the run timestamp.
PATIENT_ALERTS_UNSTAMPED = f"""WITH {_RISK_SCORES_CTE}, {_ALERTS_CTE}
SELECT patient_id, score >= 0.5 AS icu_flag, score AS icu_risk_score, score AS heuristic_risk_score,
       'Neighbor evidence supports elevated risk' AS summary
FROM alerts"""

HEURISTIC_RISK_EVALUATION = f"""WITH {_RISK_SCORES_CTE}
SELECT {confusion_matrix_sql("label", "score >= 0.5")}, {ROC_AUC}
FROM (SELECT icu_admit AS label, score,
             rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
      FROM risk JOIN labs ON patient_id = query_id WHERE score IS NOT NULL AND icu_admit IN (0, 1))"""

LABS_MEAN_IMPUTED = f"""WITH {LABS_CTE}
SELECT patient_id, {_IMPUTED_LAB_COLUMNS},
       CAST(3 - list_count([labs.wbc, labs.hemoglobin, labs.creatinine]) AS INTEGER) AS filled_count
FROM labs"""

TRAINING_SET = f"""WITH {_RISK_SCORES_CTE}, {_ALERTS_CTE},
steps AS (
    SELECT labs.*, [CASE WHEN count(DISTINCT icu_admit) OVER () > 1 THEN icu_admit <> 0 END,
                    score >= 0.5, creatinine > 2, wbc > 12, false] AS answers
    FROM labs LEFT JOIN alerts USING (patient_id))
SELECT patient_id, {_IMPUTED_LAB_COLUMNS}, answers[step] AS label_bool,
       ['given', 'alert', 'creatinine', 'wbc', 'default'][step] AS label_source
FROM (SELECT *, [i FOR i IN range(1, 6) IF answers[i] IS NOT NULL][1] AS step FROM steps)"""

"""DuckDB reference queries for the jobs in ``scores``."""

from cohortlens.plans.shared_sql import LABS_CTE, ROC_AUC, confusion_matrix_sql

_PROBABILITIES_CTE = """
probabilities AS (
    SELECT model_name, prob, icu_admit AS label FROM outside_scores JOIN patient_features USING (patient_id)
    WHERE model_name IS NOT NULL AND isfinite(prob) AND prob BETWEEN 0 AND 1 AND icu_admit IN (0, 1))"""

TOOL_CONFUSION_COLUMNS = confusion_matrix_sql(
    "icu_admit", "CASE WHEN NOT isnan(prob) THEN prob >= 0.5 END"
)

SCORE_CONFUSION = f"""
SELECT model_name, {TOOL_CONFUSION_COLUMNS}
FROM outside_scores JOIN patient_features USING (patient_id)
WHERE model_name IS NOT NULL AND icu_admit IS NOT NULL GROUP BY model_name"""

SCORE_METRICS = f"""WITH {_PROBABILITIES_CTE}
SELECT model_name, count(*) AS total, avg(label) FILTER (predicted = 1) AS "precision",
       avg(predicted) FILTER (label = 1) AS recall, avg(CAST(predicted = label AS INTEGER)) AS accuracy,
       2 * sum(predicted * label) / nullif(sum(predicted + label), 0) AS f1_score,
       avg(-ln(greatest(CASE label WHEN 1 THEN prob ELSE 1 - prob END, 1e-15))) AS log_loss, {ROC_AUC}
FROM (SELECT *, CAST(prob >= 0.5 AS INTEGER) AS predicted,
             rank() OVER (PARTITION BY model_name ORDER BY prob)
                 + (count(*) OVER (PARTITION BY model_name, prob) - 1) / 2 AS mid_rank
      FROM probabilities)
GROUP BY model_name"""

SCORE_THRESHOLD_SWEEP = f"""WITH {_PROBABILITIES_CTE}
SELECT DISTINCT model_name, prob AS threshold,
       count(*) FILTER (label = 1) OVER reached AS true_positives,
       count(*) FILTER (label = 1) OVER tool - true_positives AS false_negatives,
       count(*) FILTER (label = 0) OVER reached AS false_positives,
       count(*) FILTER (label = 0) OVER tool - false_positives AS true_negatives,
       avg(label) OVER reached AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM probabilities
WINDOW tool AS (PARTITION BY model_name), reached AS (PARTITION BY model_name ORDER BY prob DESC)"""

SCORE_CALIBRATION = f"""WITH {_PROBABILITIES_CTE}
SELECT model_name, CAST(least(floor(prob * 10), 9) AS INTEGER) AS band, count(*) AS total, avg(prob) AS mean_prob,
       avg(label) AS icu_share
FROM probabilities GROUP BY ALL"""

_LAB_RULES = {
    "wbc": "wbc > 12",
    "creatinine": "creatinine > 2",
    "either": "wbc > 12 OR creatinine > 2",
}

LAB_RULE_CONFUSION = f"WITH {LABS_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, {confusion_matrix_sql('icu_admit', f'({rule}) IS TRUE')} FROM labs"
    for name, rule in _LAB_RULES.items()
)

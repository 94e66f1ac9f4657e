"""DuckDB definitions of the jobs in ``generative``."""

AI_PROMPTS = """
SELECT patient_id,
       format('Based on these notes and labs, does this patient need ICU? Answer true or false. '
              || 'Notes: {} Labs: WBC={}, Hemoglobin={}, Creatinine={}',
              note, wbc, hemoglobin, creatinine) AS icu_prompt,
       format('Predict ICU-risk score 0.0-1.0. Notes: {}. Labs: WBC={}, Creatinine={}',
              note, wbc, creatinine) AS risk_prompt,
       format('Summarize patient notes and recommend next steps. Notes: {}. Labs: WBC={}, Hemoglobin={}, Creatinine={}',
              note, wbc, hemoglobin, creatinine) AS summary_prompt
FROM patient_embeddings LEFT JOIN patient_features USING (patient_id)"""

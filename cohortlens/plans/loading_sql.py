"""DuckDB definitions of the jobs in ``loading``."""

from cohortlens.plans.records_sql import ENCOUNTER_NOTES, FIRST_LABS
from cohortlens.plans.shared_sql import LABS_CTE, SEARCHABLE_CTE, valid_vector_sql

ACCEPTED_LINES_CTE = f"""
typed AS MATERIALIZED (
    SELECT line_no, doc ->> 'patient_id' AS patient_id, doc ->> 'note' AS note,
           TRY_CAST(doc ->> 'icu_admit' AS BIGINT) AS icu_admit, TRY_CAST(doc -> 'embedding' AS DOUBLE[]) AS embedding
    FROM (SELECT line_no, TRY_CAST(line AS JSON) AS doc FROM embedding_lines)
    WHERE json_type(doc, '$.patient_id') = 'VARCHAR'
      AND coalesce(json_type(doc, '$.note'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(doc, '$.icu_admit'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND json_type(doc, '$.embedding') = 'ARRAY'
      AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(doc, '$.embedding[*]'))),
accepted AS (FROM typed WHERE patient_id <> '' AND {valid_vector_sql("embedding")})"""

VECTORIZE_EMBEDDINGS = (
    "SELECT patient_id, note, embedding::DOUBLE[] AS embedding FROM patient_embeddings"
)

LOAD_EMBEDDINGS_JSONL = f"""WITH {ACCEPTED_LINES_CTE}
SELECT line_no, patient_id IS NOT NULL AS accepted, patient_id, note, icu_admit, embedding
FROM embedding_lines LEFT JOIN accepted USING (line_no)"""

EMBEDDING_DRIFT = f"""WITH {ACCEPTED_LINES_CTE}, {SEARCHABLE_CTE}
SELECT patient_id, line_no, accepted.note IS DISTINCT FROM searchable.note AS note_changed,
       abs(round(1 - list_cosine_similarity(embedding, vector), 9)) AS distance
FROM accepted JOIN searchable ON id = patient_id
QUALIFY line_no = max(line_no) OVER (PARTITION BY patient_id)"""

UPSERT_EMBEDDINGS = f"""WITH {ACCEPTED_LINES_CTE}
SELECT patient_id, note, embedding,
       CASE WHEN patient_id IN (SELECT patient_id FROM patient_embeddings) THEN 'updated' ELSE 'inserted' END AS origin,
       line_no
FROM accepted QUALIFY line_no = max(line_no) OVER (PARTITION BY patient_id)
UNION ALL
SELECT *, 'kept', NULL FROM ({VECTORIZE_EMBEDDINGS}) ANTI JOIN accepted USING (patient_id)"""

UPSERT_PATIENT_FEATURES = f"""WITH {LABS_CTE},
fresh AS (SELECT * FROM ({FIRST_LABS}) FULL JOIN ({ENCOUNTER_NOTES}) USING (patient_id))
SELECT patient_id, coalesce(fresh.wbc, labs.wbc) AS wbc, coalesce(fresh.hemoglobin, labs.hemoglobin) AS hemoglobin,
       coalesce(fresh.creatinine, labs.creatinine) AS creatinine,
       coalesce(fresh.icu_admit, labs.icu_admit) AS icu_admit,
       CASE WHEN fresh.patient_id IS NULL THEN 'kept' WHEN labs.patient_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM labs FULL JOIN fresh USING (patient_id)"""

UPSERT_LATEST_SCORES = """
SELECT patient_id, model_name, prob, scored_ts FROM outside_scores
WHERE patient_id IS NOT NULL AND model_name IS NOT NULL AND scored_ts IS NOT NULL AND isfinite(prob)
  AND prob BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY patient_id, model_name ORDER BY scored_ts DESC, prob DESC) = 1"""

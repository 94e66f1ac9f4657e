"""DuckDB definitions of the jobs in ``quality``."""

from cohortlens.plans.shared_sql import number


def _table_audit_sql(table: str, id_column: str, dedup_columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({id_column}) AS null_id_rows,
       count(DISTINCT {id_column}) AS patient_count,
       count({id_column}) FILTER ({id_column} NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)) AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {dedup_columns} FROM {table})) AS repeated_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({id_column}) AS n FROM {table} GROUP BY {id_column}))
           AS largest_patient_rows
FROM {table}"""


def _invalid_lab_sql(lab: str) -> str:
    return f"SELECT patient_id, 'bad_{lab}' FROM patient_features WHERE {lab} IS NOT NULL AND {number(lab)} IS NULL"


RAW_TABLE_AUDIT = " UNION ALL ".join(
    [
        _table_audit_sql("patients", "id", "*"),
        *(
            _table_audit_sql(table, "patient", "* EXCLUDE (line_no)")
            for table in ("encounters", "observations", "conditions")
        ),
    ]
)

WAREHOUSE_INPUT_AUDIT = f"""
SELECT patient_id, CASE WHEN embedding IS NULL THEN 'null_vector' WHEN len(embedding) <> 384 THEN 'wrong_length'
                        WHEN len([x FOR x IN embedding IF isfinite(x)]) < 384 THEN 'not_finite'
                        WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'zero_vector' END AS problem
FROM patient_embeddings WHERE problem IS NOT NULL
UNION ALL SELECT patient_id, 'no_features' FROM patient_embeddings ANTI JOIN patient_features USING (patient_id)
UNION ALL SELECT patient_id, 'no_embedding' FROM patient_features ANTI JOIN patient_embeddings USING (patient_id)
UNION ALL SELECT patient_id, 'bad_label' FROM patient_features WHERE icu_admit NOT IN (0, 1)
UNION ALL {_invalid_lab_sql("wbc")} UNION ALL {_invalid_lab_sql("hemoglobin")} UNION ALL {_invalid_lab_sql("creatinine")}"""

OBSERVATION_STATISTICS = f"""
SELECT description, count(*) AS reading_count, count(DISTINCT patient) AS patient_count, count(number) AS number_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, median(number) AS median_value
FROM (SELECT *, {number("value")} AS number FROM observations)
WHERE description IS NOT NULL GROUP BY description"""

"""DuckDB reference queries for the jobs in ``records``."""

from cohortlens.plans.shared_sql import number

_ENCOUNTERS_CTE = """
visits AS (
    SELECT '' AS folder, patient AS patient_id, line_no,
           concat(description, ' ', reasoncode, ' ', reasondescription) AS text,
           CASE WHEN translate(encounterclass, 'INPATE', 'inpate') = 'inpatient'
                 AND contains(translate(description, 'ICU', 'icu'), 'icu') THEN 1 ELSE 0 END AS icu_admit
    FROM encounters WHERE patient IS NOT NULL)"""

_CONDITIONS_CTE = """
diagnoses AS (
    SELECT '' AS folder, patient AS patient_id, line_no, concat(code, ' ', description) AS text
    FROM conditions WHERE patient IS NOT NULL)"""

_OBSERVATIONS_CTE = f"""
readings AS (
    SELECT '' AS folder, patient AS patient_id, line_no, description, {number("value")} AS number
    FROM observations WHERE patient IS NOT NULL)"""

_REGISTRY_CTE = """
registry AS (SELECT DISTINCT '' AS folder, id AS patient_id FROM patients WHERE id IS NOT NULL)"""

_NOTES_CTE = """
notes AS (
    SELECT folder, patient_id, array_to_string(list(text ORDER BY line_no)[1:5], ' ') AS note,
           max(icu_admit) AS icu_admit, count(*) AS encounter_count
    FROM visits GROUP BY ALL)"""

_CONDITION_TEXTS_CTE = """
condition_texts AS (
    SELECT folder, patient_id, array_to_string(list(text ORDER BY line_no)[1:5], ' ') AS conditions_text,
           count(*) AS condition_count
    FROM diagnoses GROUP BY ALL)"""

_MEASURED_LABS_CTE = """
measured AS (
    SELECT folder, patient_id, lab, arg_min(number, line_no) FILTER (description = lab) AS lab_value
    FROM (SELECT *, unnest(['WBC', 'Hemoglobin', 'Creatinine']) AS lab FROM readings) GROUP BY ALL)"""

_IMPUTED_LABS_CTE = """
first_pass AS (
    SELECT folder, patient_id, lab, lab_value IS NOT NULL AS is_measured,
           coalesce(lab_value, median(lab_value) OVER (PARTITION BY folder, lab)) AS filled
    FROM measured),
imputed AS (
    SELECT folder, patient_id, lab, coalesce(filled, median(filled) OVER (PARTITION BY folder, lab)) AS lab_value,
           CASE WHEN is_measured THEN 'measured' WHEN filled IS NOT NULL THEN 'observed_median'
                WHEN lab_value IS NOT NULL THEN 'registry_median' ELSE 'none' END AS origin
    FROM (SELECT *, unnest(['WBC', 'Hemoglobin', 'Creatinine']) AS lab FROM registry)
    LEFT JOIN first_pass USING (folder, patient_id, lab))"""

_LAB_COLUMNS = """max(lab_value) FILTER (lab = 'WBC') AS wbc, max(lab_value) FILTER (lab = 'Hemoglobin') AS hemoglobin,
    max(lab_value) FILTER (lab = 'Creatinine') AS creatinine"""

# Defines the ``features`` and ``targets`` CTEs per folder. Requires registry, visits, readings and diagnoses.
FEATURES_AND_TARGETS_CTE = rf"""{_NOTES_CTE}, {_CONDITION_TEXTS_CTE}, {_MEASURED_LABS_CTE}, {_IMPUTED_LABS_CTE},
features AS (
    SELECT folder, patient_id, note, icu_admit, conditions_text, wbc, hemoglobin, creatinine,
           coalesce(array_to_string([part FOR part IN [note, conditions_text]
                                     IF regexp_matches(part, '[^\t-\r\x{{85}}\pZ]')], '. '), '') AS combined_text
    FROM (SELECT folder, patient_id, {_LAB_COLUMNS} FROM imputed GROUP BY ALL)
    LEFT JOIN notes USING (folder, patient_id) LEFT JOIN condition_texts USING (folder, patient_id)),
targets AS (
    SELECT folder, patient_id, icu_admit, CASE WHEN wbc > 12 OR creatinine > 2 THEN 1 ELSE 0 END AS rule_label,
           CASE WHEN stays > 0 THEN coalesce(icu_admit, 0) ELSE rule_label END AS target,
           CASE WHEN stays > 0 THEN 'recorded' ELSE 'lab_rule' END AS target_source
    FROM (SELECT *, sum(icu_admit) OVER (PARTITION BY folder) AS stays FROM features))"""

_FEATURES_WITH_CLAUSE = f"WITH {_REGISTRY_CTE}, {_ENCOUNTERS_CTE}, {_OBSERVATIONS_CTE}, {_CONDITIONS_CTE}, {FEATURES_AND_TARGETS_CTE}"

ENCOUNTER_NOTES = (
    f"WITH {_ENCOUNTERS_CTE}, {_NOTES_CTE} SELECT * EXCLUDE (folder) FROM notes"
)

CONDITION_TEXTS = f"WITH {_CONDITIONS_CTE}, {_CONDITION_TEXTS_CTE} SELECT * EXCLUDE (folder) FROM condition_texts"

LAB_VALUE_PARSE = f"""
SELECT line_no, patient AS patient_id, description AS lab, value AS value_text, {number("value")} AS value_num,
       CASE WHEN value_num IS NOT NULL THEN 'number' WHEN regexp_matches(value, '[^ ]') THEN 'not_number'
            ELSE 'missing' END AS status
FROM observations WHERE description IN ('WBC', 'Hemoglobin', 'Creatinine')"""

FIRST_LABS = f"WITH {_OBSERVATIONS_CTE}, {_MEASURED_LABS_CTE} SELECT patient_id, {_LAB_COLUMNS} FROM measured GROUP BY ALL"

LABS_MEDIAN_IMPUTED = f"""
WITH {_REGISTRY_CTE}, {_OBSERVATIONS_CTE}, {_MEASURED_LABS_CTE}, {_IMPUTED_LABS_CTE} SELECT * EXCLUDE (folder) FROM imputed"""

PATIENT_ID_UNION = """
SELECT patient_id,
       EXISTS (FROM encounters WHERE patient = patient_id) AS in_encounters,
       EXISTS (FROM observations WHERE patient = patient_id) AS in_observations,
       EXISTS (FROM patients WHERE id = patient_id) AS in_registry
FROM (SELECT patient AS patient_id FROM encounters UNION SELECT patient FROM observations)
WHERE patient_id IS NOT NULL"""

BUILD_PATIENT_FEATURES = (
    f"{_FEATURES_WITH_CLAUSE} SELECT * EXCLUDE (folder) FROM features"
)

ICU_TARGET = f"{_FEATURES_WITH_CLAUSE} SELECT * EXCLUDE (folder) FROM targets"

TRAIN_TEST_SPLIT = """
SELECT DISTINCT id AS patient_id,
       CAST('0x' || md5(id || '|split|42')[1:12] AS BIGINT) / power(16, 12) < 0.2 AS is_test
FROM patients WHERE id IS NOT NULL"""

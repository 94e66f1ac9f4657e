"""DuckDB reference queries for the jobs in ``sites``."""

from cohortlens.plans.records_sql import FEATURES_AND_TARGETS_CTE
from cohortlens.plans.shared_sql import number

_INVENTORY_CTE = """
split AS MATERIALIZED (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*"?)*)', 1)] AS fields
    FROM export_lines),
files AS (
    SELECT folder, file_name, min(line_no) AS header_line_no, arg_min(fields, line_no) AS header,
           count(*) - 1 AS data_lines
    FROM split GROUP BY ALL),
inventory AS (
    SELECT wanted.folder, source, file_name, header_line_no, header, data_lines
    FROM (SELECT DISTINCT folder, unnest(['patients', 'encounters', 'observations', 'conditions']) AS source
          FROM files) wanted
    LEFT JOIN files ON files.folder = wanted.folder AND data_lines > 0
                   AND file_name IN (source || '.csv', upper(source[1]) || source[2:] || '.csv')
    QUALIFY row_number() OVER (PARTITION BY wanted.folder, source ORDER BY file_name DESC) = 1)"""

_LAYOUTS_CTE = f"""{_INVENTORY_CTE},
named AS (
    SELECT *, [name FOR name IN CASE source WHEN 'patients' THEN ['ID', 'Id', 'id', 'patient_id', 'PATIENT']
                                            ELSE ['PATIENT', 'patient', 'patient_id', 'Id', 'id'] END
               IF list_contains(header, name)][1] AS named_id,
           CASE source WHEN 'encounters' THEN 'DESCRIPTION|REASON' WHEN 'conditions' THEN 'DESCRIPTION|CODE' END
               AS text_pattern
    FROM inventory WHERE file_name IS NOT NULL),
layouts AS MATERIALIZED (
    SELECT *, coalesce(named_id, CASE source WHEN 'patients' THEN header[1] END) AS id_column,
           [i FOR i IN range(1, len(header) + 1) IF regexp_matches(upper(header[i]), text_pattern)] AS text_positions,
           CASE WHEN named_id IS NOT NULL THEN 'ok' WHEN source = 'patients' THEN 'first_column'
                WHEN source = 'conditions' THEN 'skipped' ELSE 'error' END AS layout_status
    FROM named)"""

_PARSED_LINES_CTE = f"""{_LAYOUTS_CTE},
judged AS MATERIALIZED (
    SELECT *, CASE WHEN id_column IS NULL THEN 'no_id_column'
                   WHEN len(regexp_extract_all(line, '"')) % 2 = 1 OR len(fields) <> len(header) THEN 'malformed'
                   WHEN fields[list_position(header, id_column)] = '' THEN 'no_patient' ELSE 'ok' END AS status
    FROM split JOIN layouts USING (folder, file_name) WHERE line_no > header_line_no),
sound AS MATERIALIZED (
    SELECT line_no, folder, source, fields[list_position(header, id_column)] AS patient_id,
           CASE WHEN len(text_positions) > 0 THEN array_to_string(list_select(fields, text_positions), ' ')
                WHEN source = 'encounters' THEN 'No description' ELSE '' END AS text,
           nullif(fields[list_position(header, 'DESCRIPTION')], '') AS description,
           nullif(fields[list_position(header, 'VALUE')], '') AS value_text,
           CASE WHEN translate(fields[list_position(header, 'ENCOUNTERCLASS')], 'INPATE', 'inpate') = 'inpatient'
                 AND contains(translate(description, 'ICU', 'icu'), 'icu') THEN 1 ELSE 0 END AS icu_admit
    FROM judged WHERE status = 'ok')"""

_FEATURES_WITH_CLAUSE = f"""WITH {_PARSED_LINES_CTE},
kept AS (FROM sound WHERE folder NOT IN (SELECT folder FROM layouts WHERE layout_status = 'error')),
registry AS (
    SELECT DISTINCT folder, patient_id FROM kept
    WHERE source = 'patients'
       OR (source <> 'conditions' AND folder NOT IN (SELECT folder FROM layouts WHERE source = 'patients'))),
visits AS (FROM kept WHERE source = 'encounters'),
diagnoses AS (FROM kept WHERE source = 'conditions'),
readings AS (SELECT *, {number("value_text")} AS number FROM kept WHERE source = 'observations'),
{FEATURES_AND_TARGETS_CTE}"""

EXPORT_FILE_INVENTORY = f"""WITH {_INVENTORY_CTE}
SELECT folder, source, file_name, coalesce(data_lines, 0) AS data_lines,
       CAST(coalesce(len(header), 0) AS INTEGER) AS column_count
FROM inventory"""

EXPORT_COLUMN_DISCOVERY = f"""WITH {_LAYOUTS_CTE}
SELECT folder, source, id_column, list_select(header, text_positions) AS text_columns, layout_status AS status
FROM layouts"""

_LINE_OUTCOMES = (
    "ok",
    "no_id_column",
    "malformed",
    "no_patient",
    "site_rejected",
    "shadowed",
    "unrecognised",
)

SITE_DELIVERY_REPORT = f"""WITH {_PARSED_LINES_CTE},
spellings AS (
    SELECT DISTINCT source, unnest([source, upper(source[1]) || source[2:]]) || '.csv' AS file_name FROM inventory),
outcomes AS (
    SELECT folder, source, file_name,
           CASE WHEN line_no = header_line_no THEN 'header' WHEN source IS NULL THEN 'unrecognised'
                WHEN status = 'ok' AND folder IN (SELECT folder FROM layouts WHERE layout_status = 'error')
                THEN 'site_rejected' ELSE coalesce(status, 'shadowed') END AS outcome
    FROM export_lines JOIN files USING (folder, file_name) LEFT JOIN spellings USING (file_name)
    LEFT JOIN (SELECT line_no, status FROM judged) USING (line_no))
SELECT folder, source, file_name, {", ".join(f"count(*) FILTER (outcome = '{outcome}') {outcome}_lines" for outcome in _LINE_OUTCOMES)}
FROM outcomes GROUP BY ALL"""

LOAD_ENCOUNTERS_CSV = f"""WITH {_PARSED_LINES_CTE}
SELECT line_no, folder, status, patient_id, text AS note, icu_admit
FROM judged LEFT JOIN sound USING (line_no, folder, source) WHERE source = 'encounters'"""

LOAD_OBSERVATIONS_CSV = f"""WITH {_PARSED_LINES_CTE}
SELECT line_no, folder, status, patient_id, description, value_text, {number("value_text")} AS value_num
FROM judged LEFT JOIN sound USING (line_no, folder, source) WHERE source = 'observations'"""

FOLDER_PATIENT_FEATURES = f"""{_FEATURES_WITH_CLAUSE}
SELECT * REPLACE (
    CASE WHEN folder IN (SELECT folder FROM layouts WHERE source = 'encounters') THEN note ELSE '' END AS note,
    CASE WHEN folder IN (SELECT folder FROM layouts WHERE source = 'conditions' AND layout_status = 'ok')
         THEN conditions_text ELSE '' END AS conditions_text)
FROM features"""

FOLDER_ICU_TARGET = f"{_FEATURES_WITH_CLAUSE} SELECT * FROM targets"

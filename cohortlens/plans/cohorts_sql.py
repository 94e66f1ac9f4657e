"""DuckDB definitions of the jobs in ``cohorts``."""

from cohortlens.plans.shared_sql import LABS_CTE, SEARCHABLE_CTE, hits

_COHORTS = f"""{LABS_CTE}, {SEARCHABLE_CTE},
anchors AS (SELECT id, vector FROM searchable JOIN labs ON patient_id = id WHERE creatinine > 2),
{hits("anchors", 50)}"""

RARE_PATTERN_COHORTS = f"""WITH {_COHORTS}
SELECT query_id AS anchor_id, count(*) AS neighbor_count, min(distance) AS closest, max(distance) AS farthest
FROM hits GROUP BY query_id ORDER BY neighbor_count DESC, anchor_id"""

RARE_COHORT_MEMBERS = f"""WITH {_COHORTS}
SELECT neighbor_id AS patient_id, count(*) AS anchor_count,
       first(query_id ORDER BY distance, query_id) AS nearest_anchor_id, min(distance) AS distance, creatinine
FROM hits LEFT JOIN labs ON labs.patient_id = neighbor_id
WHERE neighbor_id NOT IN (SELECT id FROM anchors) GROUP BY neighbor_id, creatinine"""

RARE_PATTERN_COMPONENTS = f"""WITH RECURSIVE {_COHORTS},
links AS MATERIALIZED (
    SELECT unnest([query_id, neighbor_id]) AS here, unnest([neighbor_id, query_id]) AS there
    FROM hits WHERE neighbor_id IN (SELECT id FROM anchors)),
reached(anchor_id, origin) AS (
    SELECT id, id FROM anchors
    UNION SELECT there, origin FROM reached JOIN links ON here = anchor_id WHERE origin < there)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT anchor_id, min(origin) AS cluster_id FROM reached GROUP BY anchor_id)"""

LAB_PATTERN_SCREEN = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE},
judged AS (
    SELECT id, CASE WHEN icu_admit IN (0, 1) THEN icu_admit END AS label,
           unnest(['high_wbc', 'low_hemoglobin', 'wbc_and_creatinine']) AS pattern_name,
           unnest([wbc > 12, hemoglobin < 10, wbc > 12 AND creatinine > 2]) AS matches
    FROM searchable LEFT JOIN labs ON patient_id = id),
anchors AS (FROM searchable WHERE id IN (SELECT id FROM judged WHERE matches)),
{hits("anchors", 50)},
members AS (
    SELECT DISTINCT pattern_name, neighbor_id AS id, true AS near FROM hits JOIN judged ON id = query_id AND matches),
roles AS (
    SELECT *, CASE WHEN matches THEN 'anchor' WHEN near THEN 'lookalike' ELSE 'other' END AS role
    FROM judged LEFT JOIN members USING (pattern_name, id))
SELECT pattern_name, role, count(id) AS patient_count, count(label) AS labelled_count, avg(label) AS icu_share
FROM (SELECT unnest(['high_wbc', 'low_hemoglobin', 'wbc_and_creatinine']) AS pattern_name)
CROSS JOIN (SELECT unnest(['anchor', 'lookalike', 'other']) AS role)
LEFT JOIN roles USING (pattern_name, role) GROUP BY ALL"""

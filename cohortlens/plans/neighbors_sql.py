"""DuckDB definitions of the jobs in ``neighbors``."""

from cohortlens.plans.shared_sql import LABS_CTE, SEARCHABLE_CTE, hits

_NON_SELF_HITS_CTE = hits("searchable", 10, condition="q.id <> b.id")

_LABEL_PROPAGATION_CTES = ", ".join(f"""
scores_{step} AS MATERIALIZED (
    SELECT own.id, own.label, coalesce(own.label, avg(other.score), own.score) AS score
    FROM scores_{step - 1} own LEFT JOIN hits ON query_id = own.id
    LEFT JOIN scores_{step - 1} other ON other.id = neighbor_id
    GROUP BY own.id, own.label, own.score)""" for step in range(1, 11))

DISTRIBUTION_COLUMNS = """count(*) AS neighbors_considered, min(distance) AS min_distance,
    quantile_disc(distance, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS quintile_distances, max(distance) AS max_distance"""

SIMILAR_PATIENTS = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE}, {hits("(FROM searchable ORDER BY id LIMIT 1)", 10)}
SELECT id AS patient_id, note AS combined_text, wbc, hemoglobin, creatinine, avg(wbc) OVER () AS neighbor_wbc_avg,
       avg(hemoglobin) OVER () AS neighbor_hb_avg, avg(creatinine) OVER () AS neighbor_creatinine_avg,
       count(*) OVER () AS neighbor_count, distance
FROM hits JOIN searchable ON id = neighbor_id LEFT JOIN labs ON labs.patient_id = id ORDER BY hit_rank"""

NEIGHBOR_DISTANCE_DISTRIBUTION = f"""
WITH {SEARCHABLE_CTE}, {hits("(FROM searchable ORDER BY md5(id || '|42') LIMIT 1)", 100)}
SELECT query_id, {DISTRIBUTION_COLUMNS} FROM hits GROUP BY query_id"""

QUERY_PANEL_SAMPLE = f"""WITH {SEARCHABLE_CTE}
SELECT id AS patient_id, CAST(row_number() OVER (ORDER BY md5(id || '|42'), id) AS INTEGER) AS draw_no, note,
       vector AS embedding
FROM searchable QUALIFY draw_no <= 200"""

PATIENT_NEIGHBOR_GRAPH = f"""WITH {SEARCHABLE_CTE}, {_NON_SELF_HITS_CTE}
SELECT query_id AS patient_id, hit_rank, neighbor_id, distance FROM hits"""

ISOLATED_PATIENTS = f"""WITH {SEARCHABLE_CTE}, {_NON_SELF_HITS_CTE}
SELECT patient_id, CAST(row_number() OVER (ORDER BY mean_distance DESC, patient_id) AS INTEGER) AS isolation_rank,
       mean_distance, nearest_id, nearest_distance
FROM (SELECT query_id AS patient_id, round(avg(distance), 9) AS mean_distance,
             arg_min(neighbor_id, hit_rank) AS nearest_id, min(distance) AS nearest_distance
      FROM hits GROUP BY query_id)
QUALIFY isolation_rank <= 100"""

NEIGHBOR_LAB_IMPUTATION = f"""WITH {LABS_CTE}, {SEARCHABLE_CTE}, {_NON_SELF_HITS_CTE},
results AS (
    SELECT patient_id, unnest(['wbc', 'hemoglobin', 'creatinine']) AS lab,
           unnest([wbc, hemoglobin, creatinine]) AS result
    FROM labs)
SELECT gap.patient_id, gap.lab,
       coalesce(avg(donor.result), (SELECT avg(result) FROM results WHERE lab = gap.lab), 0) AS estimate,
       CAST(count(donor.result) AS INTEGER) AS donor_count,
       CASE WHEN count(donor.result) > 0 THEN 'neighbors' ELSE 'table' END AS origin
FROM results gap LEFT JOIN hits ON query_id = gap.patient_id
LEFT JOIN results donor ON donor.patient_id = neighbor_id AND donor.lab = gap.lab
WHERE gap.result IS NULL GROUP BY gap.patient_id, gap.lab"""

ICU_LABEL_SPREAD = f"""WITH {SEARCHABLE_CTE}, {_NON_SELF_HITS_CTE},
scores_0 AS MATERIALIZED (
    SELECT id, label, coalesce(label, avg(label) OVER (), 0) AS score
    FROM (SELECT id, CASE WHEN icu_admit IN (0, 1) THEN icu_admit END AS label
          FROM searchable LEFT JOIN patient_features ON patient_id = id)),
{_LABEL_PROPAGATION_CTES}
SELECT own.id AS patient_id, own.score AS spread_score, CAST(count(other.label) AS INTEGER) AS labelled_neighbors
FROM scores_10 own LEFT JOIN hits ON query_id = own.id LEFT JOIN scores_0 other ON other.id = neighbor_id
WHERE own.label IS NULL GROUP BY own.id, own.score"""

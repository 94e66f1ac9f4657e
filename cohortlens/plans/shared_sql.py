"""DuckDB SQL fragments shared by the reference queries. They favor readability over performance."""


def number(text_expr: str) -> str:
    """Return a SQL expression that parses text as a finite decimal number, or yields null if it is not one."""
    return (
        f"CASE WHEN regexp_full_match({text_expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        f"AND isfinite(TRY_CAST({text_expr} AS DOUBLE)) THEN TRY_CAST({text_expr} AS DOUBLE) END"
    )


def valid_vector_sql(vector: str) -> str:
    """Return a SQL predicate that checks that the vector has 384 finite elements, not all zero."""
    return (
        f"len({vector}) = 384 AND len([x FOR x IN {vector} IF isfinite(x)]) = 384 "
        f"AND len([x FOR x IN {vector} IF x <> 0]) > 0"
    )


def hits(
    queries: str, k: int, base: str = "searchable", condition: str = "TRUE"
) -> str:
    """Return the ``hits`` CTE, a brute-force k-NN search yielding query_id, neighbor_id, distance and hit_rank."""
    return f"""
hits AS MATERIALIZED (
    SELECT query_id, unnest(best, recursive := true), CAST(generate_subscripts(best, 1) AS INTEGER) AS hit_rank
    FROM (
        SELECT q.id AS query_id,
               min({{'distance': abs(round(1 - list_cosine_similarity(q.vector, b.vector), 9)), 'neighbor_id': b.id}},
                   {k}) AS best
        FROM {queries} q JOIN {base} b ON {condition}
        GROUP BY q.id))"""


def confusion_matrix_sql(label: str, predicted: str) -> str:
    """Return SQL aggregates for ``total_eval`` and the four confusion matrix counts."""
    return f"""count({label}) AS total_eval,
    count(*) FILTER ({label} = 1 AND ({predicted})) AS true_positives,
    count(*) FILTER ({label} = 1 AND NOT ({predicted})) AS false_negatives,
    count(*) FILTER ({label} = 0 AND ({predicted})) AS false_positives,
    count(*) FILTER ({label} = 0 AND NOT ({predicted})) AS true_negatives"""


LABS_CTE = f"""
labs AS (
    SELECT patient_id, {number("wbc")} AS wbc, {number("hemoglobin")} AS hemoglobin,
           {number("creatinine")} AS creatinine, icu_admit
    FROM patient_features)"""

SEARCHABLE_CTE = f"""
searchable AS MATERIALIZED (
    SELECT patient_id AS id, note, CAST(embedding AS DOUBLE[]) AS vector
    FROM patient_embeddings WHERE {valid_vector_sql("embedding")})"""

NOTES_CTE = f"""
notes AS MATERIALIZED (
    SELECT DISTINCT note_id AS id, CAST(embedding AS DOUBLE[]) AS vector FROM new_notes WHERE {valid_vector_sql("embedding")})"""

# Requires the ``labs`` and ``hits`` CTEs.
RISK_CTE = """
components AS (
    SELECT hits.*, wbc, creatinine,
           (coalesce(creatinine, 0) / nullif((SELECT max(creatinine) FROM labs), 0)
            + coalesce(wbc, 0) / nullif((SELECT max(wbc) FROM labs), 0) + 1 - distance) / 3 AS component
    FROM hits LEFT JOIN labs ON labs.patient_id = neighbor_id),
risk AS (
    SELECT query_id, round(avg(component), 9) AS score, arg_min(neighbor_id, hit_rank) AS nearest_id
    FROM components GROUP BY query_id)"""

# Computes ROC AUC from the Mann-Whitney U statistic. Each row needs a ``label`` and the ``mid_rank`` of its score.
ROC_AUC = """(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0) AS roc_auc"""

"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BOILERPLATE_FREE_DOCUMENTS = """
WITH pages AS (
    SELECT *, coalesce(source, '') AS host, string_split(text, chr(10)) AS parts,
           count(*) OVER (PARTITION BY coalesce(source, '')) AS host_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS bare
    FROM (SELECT doc_id, host, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM pages)
), boilerplate AS (
    SELECT host, bare FROM lines WHERE bare <> '' GROUP BY host, bare, host_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / host_pages > 0.02
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (host, bare) GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(len(parts), 0) AS n_lines, coalesce(len(parts), 0) - coalesce(n_kept, 0) AS n_dropped
FROM pages LEFT JOIN kept USING (doc_id)
"""

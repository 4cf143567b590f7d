WITH numbered AS MATERIALIZED (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, row_number() OVER () AS page,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
),
split AS (
    SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM numbered
),
counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare,
        count(DISTINCT page) OVER (PARTITION BY source, bare) AS n_pages
    FROM split
),
kept AS (
    SELECT page, string_agg(line, chr(10) ORDER BY position) AS text, count(*) AS n_kept
    FROM counted
    WHERE bare = '' OR n_pages < 5 OR n_pages / site_pages <= 0.01
    GROUP BY page
)
SELECT doc_id, source, if(lines IS NULL, NULL, coalesce(text, '')) AS text, coalesce(len(lines), 0) AS n_lines,
    n_lines - coalesce(n_kept, 0) AS n_dropped
FROM numbered LEFT JOIN kept USING (page)

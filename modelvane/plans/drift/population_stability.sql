WITH numbers AS (
    SELECT * FROM all_cells WHERE is_double AND x IS NOT NULL
), ranked AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS rank,
           count(*) OVER (PARTITION BY column_name) AS size
    FROM numbers
    WHERE in_baseline
), deciles AS (
    SELECT column_name, list(DISTINCT edge) AS edges
    FROM (SELECT column_name, k, min(x) AS edge FROM ranked, range(1, 10) AS tenths(k)
          WHERE 10 * rank >= k * size GROUP BY ALL)
    GROUP BY ALL
), binned AS (
    SELECT if(in_baseline, NULL, day) AS day, if(in_baseline, NULL, model_version) AS model_version, column_name,
           len(edges) + 1 AS bins, list(len([edge FOR edge IN edges IF edge < x])) AS members
    FROM numbers JOIN deciles USING (column_name)
    WHERE in_baseline OR day IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT * EXCLUDE (members), len(members) AS n,
           greatest(len([member FOR member IN members IF member = bin]) / len(members), 0.0001) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin FROM binned)
)
SELECT p.day, p.model_version, column_name, p.n, p.bins::INT AS bins,
       sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares AS p JOIN shares AS q USING (column_name, bin)
WHERE p.day IS NOT NULL AND q.day IS NULL
GROUP BY ALL

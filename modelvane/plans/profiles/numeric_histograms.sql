WITH binned AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi,
           if(lo = hi, 0, least(19, floor((x - lo) / (hi - lo) * 20)))::INT AS bin
    FROM dated_cells
    WHERE is_double AND x IS NOT NULL
)
SELECT *, n / sum(n) OVER (PARTITION BY day, model_version, column_name) AS share
FROM (SELECT day, model_version, column_name, bin,
             lo + (hi - lo) * bin / 20 AS bin_low, lo + (hi - lo) * (bin + 1) / 20 AS bin_high, count(*) AS n
      FROM binned
      GROUP BY ALL)

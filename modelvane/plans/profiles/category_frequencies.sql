SELECT *, n / sum(n) OVER (PARTITION BY day, model_version, column_name) AS share
FROM (SELECT day, model_version, column_name, category AS value, count(*) AS n
      FROM dated_cells
      WHERE category IS NOT NULL
      GROUP BY ALL)

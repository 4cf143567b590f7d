SELECT *, sum(n * abs(mean_score - observed_rate)) OVER model / sum(n) OVER model AS calibration_error
FROM (SELECT model_version, least(9, floor(p * 10))::INT AS band,
             count(*) AS n, avg(p) AS mean_score, avg(y) AS observed_rate
      FROM scored_rows
      GROUP BY ALL)
WINDOW model AS (PARTITION BY model_version)

WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi,
           if(is_double, if(lo = hi, 0, least(19, floor((x - lo) / (hi - lo) * 20)))::INT::TEXT, category) AS bucket
    FROM dated_cells
    WHERE present = 1
), counts AS (
    SELECT day + lag::INT AS day, column_name, bucket, sum(1 - lag) AS a, sum(lag) AS b
    FROM cells, range(2) AS lags(lag)
    GROUP BY ALL
), shares AS (
    SELECT *, a / sum(a) OVER pair AS p, b / sum(b) OVER pair AS q
    FROM counts
    WINDOW pair AS (PARTITION BY day, column_name)
    QUALIFY sum(a) OVER pair > 0 AND sum(b) OVER pair > 0
), distances AS (
    SELECT day, column_name,
           sqrt(abs(sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))) / 2)
               AS js_distance,
           first(struct_pack(bucket, p, q) ORDER BY round(p - q, 9) DESC, bucket) AS top
    FROM shares
    GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY round(js_distance, 9) DESC, column_name))::INT AS place,
       column_name, js_distance, top.bucket AS top_bucket, top.q AS share_before, top.p AS share_now
FROM distances
QUALIFY place <= 3

WITH cells AS (
    SELECT date_trunc('month', l_shipdate)::DATE AS window_start, l_returnflag,
           unnest(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax', 'l_returnflag', 'l_linestatus',
                   'l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber']) AS column_name,
           unnest([l_quantity, l_extendedprice, l_discount, l_tax]) AS number,
           unnest([NULL, NULL, NULL, NULL, l_returnflag, l_linestatus]) AS category,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, l_orderkey, l_partkey, l_suppkey, l_linenumber]) AS id
    FROM lineitem
    WHERE l_shipdate IS NOT NULL
), ranged AS (
    SELECT *, if(isfinite(number), number, NULL) AS x,
           min(x) OVER (PARTITION BY column_name) AS low, max(x) OVER (PARTITION BY column_name) AS high
    FROM cells
), sliced AS (
    SELECT *, unnest([NULL, 'l_returnflag']) AS slice_key, unnest([NULL, l_returnflag]) AS slice_value,
           CASE WHEN x IS NULL THEN category
                WHEN low = high THEN '0'
                ELSE least(19, floor((x - low) / (high - low) * 20))::INT::TEXT
           END AS bucket
    FROM ranged
), profile AS (
    SELECT struct_pack(window_start, slice_key, slice_value, column_name) AS pair,
           count(bucket) + count(id) AS count, 100 - 100 * (count(bucket) + count(id)) / count(*) AS percent_null,
           avg(x) AS avg, min(x) AS min, max(x) AS max
    FROM sliced
    GROUP BY ALL
), buckets AS (
    SELECT struct_pack(window_start := (window_start + to_months(lag::INT))::DATE, slice_key, slice_value, column_name)
               AS pair,
           bucket, sum(1 - lag) AS a, sum(lag) AS b
    FROM sliced, range(2) AS lags(lag)
    WHERE bucket IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, a / sum(a) OVER (PARTITION BY pair) AS p, b / sum(b) OVER (PARTITION BY pair) AS q FROM buckets
), drift AS (
    SELECT pair,
           sqrt(abs(sum(if(a > 0, p * log2(2 * p / (p + q)), 0) + if(b > 0, q * log2(2 * q / (p + q)), 0))) / 2)
               AS js_distance
    FROM shares
    GROUP BY ALL
    HAVING sum(a) > 0 AND sum(b) > 0
)
SELECT unnest(pair), count, percent_null, avg, min, max, js_distance FROM profile LEFT JOIN drift USING (pair)

WITH verdicts AS (
    SELECT *, row_number() OVER latest_first > 1 AS is_superseded,
           first_value(actual_caught) OVER latest_first AS final_label
    FROM (SELECT DISTINCT * FROM label_updates)
    WINDOW latest_first AS (PARTITION BY play_id ORDER BY labeled_at DESC, update_id DESC)
)
SELECT label_source,
       count(*) AS verdicts,
       count(*) - count(actual_caught) AS withdrawals,
       count(*) FILTER (is_superseded) AS superseded,
       count(*) FILTER (actual_caught IS DISTINCT FROM final_label) AS overturned,
       overturned / nullif(superseded, 0) AS overturn_rate
FROM verdicts
GROUP BY label_source

-- Every row of the log with its winning verdict and final label.
SELECT log.*, update_id, if(update_id IS NULL, log.actual_caught, winner.actual_caught) AS final_label
FROM whole_log AS log
LEFT JOIN (SELECT * FROM label_updates
           QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY labeled_at DESC, update_id DESC) = 1) AS winner
    USING (play_id)

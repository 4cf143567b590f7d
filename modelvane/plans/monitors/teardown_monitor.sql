SELECT unnest(['refreshed', 'monitor_deleted', 'source_dropped', 'repeated']) AS stage,
       unnest([count(*), count(*), NULL, NULL]) AS source_rows,
       unnest([true, false, false, false]) AS has_profile,
       unnest([true, false, false, false]) AS has_drift
FROM inference_log

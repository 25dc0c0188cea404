SELECT source_name,
       CASE WHEN source_name = 'fx_rates_api'
            THEN (SELECT strftime(max(modified_at), '%Y-%m-%dT%H:%M:%SZ') FROM fx_stage_files)
            ELSE last_loaded_value END AS last_loaded_value,
       CASE WHEN source_name = 'fx_rates_api' THEN TIMESTAMP '2024-04-02 06:00:00' ELSE last_updated_at END
         AS last_updated_at,
       CASE WHEN source_name = 'fx_rates_api' THEN 'SUCCESS' ELSE last_run_status END AS last_run_status
FROM load_bookmarks

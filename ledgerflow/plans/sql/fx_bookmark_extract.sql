SELECT file_path, size_bytes, modified_at FROM fx_stage_files
WHERE modified_at > (
  SELECT CASE WHEN regexp_full_match(trim(last_loaded_value), '\d{4}-\d{2}-\d{2}')
              THEN CAST(CAST(trim(last_loaded_value) AS DATE) AS TIMESTAMP)
              ELSE TRY_CAST(regexp_replace(trim(last_loaded_value), '(Z|[+-]00:?00)$', '') AS TIMESTAMP) END
  FROM load_bookmarks WHERE source_name = 'fx_rates_api')

SELECT count(*) AS staged_files,
       count(*) FILTER (WHERE _loaded_at <= TIMESTAMP '2024-03-15 06:30:00') AS loaded_files,
       count(*) FILTER (WHERE NOT _loaded_at <= TIMESTAMP '2024-03-15 06:30:00') AS pending_files,
       max(_loaded_at) FILTER (WHERE _loaded_at <= TIMESTAMP '2024-03-15 06:30:00') AS last_load_at
FROM fx_runs WHERE modified_at <= TIMESTAMP '2024-03-15 06:30:00'

-- Shared CTEs for DuckDB: FX landing files loaded by the daily 06:00 UTC runs
-- (2024-01-02 to 2024-04-02), split into documents, typed and flattened.
fx_runs AS (
  SELECT f.*,
         greatest(CASE WHEN date_trunc('day', modified_at - INTERVAL 6 HOUR) + INTERVAL 6 HOUR < modified_at
                       THEN date_trunc('day', modified_at - INTERVAL 6 HOUR) + INTERVAL 30 HOUR
                       ELSE date_trunc('day', modified_at - INTERVAL 6 HOUR) + INTERVAL 6 HOUR END,
                  TIMESTAMP '2024-01-02 06:00:00') AS _loaded_at
  FROM fx_stage_files f
),
fx_loaded AS (
  SELECT * FROM fx_runs WHERE _loaded_at <= TIMESTAMP '2024-04-02 06:00:00'
),
fx_lines AS (
  SELECT file_path, list_filter(string_split(replace(content, chr(13), ''), chr(10)), lambda x: trim(x) <> '') AS ls
  FROM fx_loaded
),
fx_shape AS (
  SELECT l.*, f._loaded_at, f.content,
         CASE WHEN json_valid('[' || f.content || ']') THEN json_array_length('[' || f.content || ']') = 1
              ELSE FALSE END AS single,
         len(l.ls) >= 2 AND list_bool_and(list_transform(l.ls, lambda x: CASE WHEN json_valid('[' || x || ']')
                                                        THEN json_array_length('[' || x || ']') = 1 ELSE FALSE END))
           AS lines_ok
  FROM fx_lines l JOIN fx_loaded f USING (file_path)
),
raw_fx AS (
  SELECT file_path, CAST(i - 1 AS INTEGER) AS doc_index, docs[i] AS document, _loaded_at
  FROM (
    SELECT file_path, _loaded_at,
           CASE WHEN single AND json_type(content) = 'ARRAY'
                THEN list_transform(range(json_array_length(content)::BIGINT),
                                    lambda k: json_extract(content, '$[' || k || ']')::VARCHAR)
                WHEN single THEN [trim(content)]
                WHEN lines_ok THEN list_transform(ls, lambda x: trim(x)) END AS docs
    FROM fx_shape) s,
    range(1, coalesce(len(docs), 0) + 1) r(i)
),
bronze_fx AS (
  SELECT file_path, doc_index,
         CASE WHEN json_type(document, '$.base') = 'VARCHAR' THEN document->>'$.base' END AS base_currency,
         CASE WHEN json_type(document, '$.date') = 'VARCHAR' AND regexp_full_match(document->>'$.date', '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(document->>'$.date' AS DATE) END AS rate_date,
         document, _loaded_at
  FROM raw_fx WHERE json_type(document) = 'OBJECT'
),
fx_candidates AS (
  SELECT b.base_currency, b.rate_date, k AS quote_currency, TRY_CAST(json_extract(b.document, '$.rates."' || k || '"') AS DOUBLE) AS rate,
         b._loaded_at, s.modified_at, b.file_path, b.doc_index
  FROM (SELECT *, unnest(json_keys(document, '$.rates')) AS k FROM bronze_fx
        WHERE base_currency IS NOT NULL AND rate_date IS NOT NULL AND json_type(document, '$.rates') = 'OBJECT') b
  JOIN fx_stage_files s USING (file_path)
  WHERE json_type(b.document, '$.rates."' || k || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
fx_flat AS (
  SELECT base_currency, rate_date, quote_currency, rate, _loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY base_currency, rate_date, quote_currency
                                 ORDER BY _loaded_at DESC, modified_at DESC, file_path DESC, doc_index DESC,
                                          rate DESC) AS rn
    FROM fx_candidates) WHERE rn = 1
)

SELECT source_name, max_loaded_at,
       CAST(floor((epoch_us(TIMESTAMP '2024-04-06 12:00:00') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT)
         AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2024-04-06 12:00:00') - epoch_us(max_loaded_at) >= (err + 1) * 1000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2024-04-06 12:00:00') - epoch_us(max_loaded_at) >= (warn + 1) * 1000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT 'raw_transactions_streaming' AS source_name, max(_loaded_at) AS max_loaded_at, CAST(21600 AS BIGINT) AS warn,
             CAST(86400 AS BIGINT) AS err FROM raw_transactions
      UNION ALL
      SELECT 'raw_fx_rates_batch', max(_loaded_at), CAST(172800 AS BIGINT), CAST(345600 AS BIGINT) FROM raw_fx)

-- uses: ingest_raw_tables, validate_raw_tables, prepare_purchases
WITH landed AS (SELECT DISTINCT table_name, n_rows FROM ingest_raw_tables)
SELECT 'ingest' AS stage, table_name, n_rows, true AS passed FROM landed
UNION ALL
SELECT 'validate', table_name, count(rule), count(*) FILTER (severity = 'error') = 0
FROM landed LEFT JOIN validate_raw_tables USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'transform', 'purchases', count(*), true FROM prepare_purchases

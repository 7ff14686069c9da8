-- uses: raw_cells, profile_columns
WITH specs AS (
    SELECT * FROM column_specs WHERE table_name IN (SELECT table_name FROM profile_columns)
), layout_findings AS (
    SELECT table_name, column_name, 'missing_column' AS rule,
           CASE WHEN is_required OR is_used IS NOT false THEN 'error' ELSE 'warning' END AS severity, 0 AS observed
    FROM specs ANTI JOIN profile_columns USING (table_name, column_name)
    UNION ALL
    SELECT table_name, column_name, 'undeclared_column', 'warning', 0
    FROM profile_columns ANTI JOIN specs USING (table_name, column_name)
    UNION ALL
    SELECT table_name, column_name, 'untyped_column', 'warning', 0
    FROM profile_columns JOIN specs USING (table_name, column_name)
    WHERE declared_type IS NULL
    UNION ALL
    SELECT table_name, column_name, 'wrong_type', 'error', count(*)
    FROM raw_cells JOIN specs USING (table_name, column_name)
    WHERE declared_type = 'integer'
      AND CASE stored_as WHEN 'DOUBLE' THEN text::DOUBLE <> floor(text::DOUBLE)
                         WHEN 'VARCHAR' THEN NOT regexp_full_match(text, '[0-9]+') END
    GROUP BY table_name, column_name
), numbers AS (
    SELECT table_name, column_name, try_cast(text AS DOUBLE) AS value
    FROM raw_cells
    WHERE stored_as IN ('INTEGER', 'BIGINT', 'DOUBLE')
), quartiles AS (
    SELECT table_name, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM numbers
    GROUP BY ALL
), value_findings AS (
    SELECT table_name, column_name, 'low_fill' AS rule, n_rows - n_null AS observed
    FROM profile_columns JOIN specs USING (table_name, column_name)
    WHERE is_required AND n_rows - n_null < 0.5 * n_rows
    UNION ALL SELECT table_name, column_name, 'id_like', n_distinct FROM profile_columns WHERE is_id_like
    UNION ALL SELECT table_name, column_name, 'constant', 1 FROM profile_columns WHERE is_constant
    UNION ALL SELECT table_name, column_name, 'near_constant', top_count FROM profile_columns WHERE is_near_constant
    UNION ALL
    SELECT table_name, column_name, 'outliers', count(*)
    FROM numbers JOIN quartiles USING (table_name, column_name)
    WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
    GROUP BY table_name, column_name
), distinct_rows (table_name, n_different) AS (
    SELECT 'offers', count(*) FROM (SELECT DISTINCT * FROM offers)
    UNION ALL SELECT 'offer_parties', count(*) FROM (SELECT DISTINCT * FROM offer_parties)
    UNION ALL SELECT 'client_master', count(*) FROM (SELECT DISTINCT * FROM client_master)
    UNION ALL SELECT 'product_types', count(*) FROM (SELECT DISTINCT * FROM product_types)
    UNION ALL SELECT 'party_roles', count(*) FROM (SELECT DISTINCT * FROM party_roles)
)
SELECT * FROM layout_findings
UNION ALL
SELECT table_name, column_name, rule, 'warning', observed
FROM value_findings ANTI JOIN layout_findings USING (table_name, column_name)
UNION ALL
SELECT DISTINCT table_name, '*', 'duplicate_rows', 'warning', n_rows - n_different
FROM distinct_rows JOIN profile_columns USING (table_name)
WHERE n_rows > n_different

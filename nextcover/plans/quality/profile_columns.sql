-- uses: raw_cells
WITH measured AS (
    SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (text IS NOT NULL), 0)::BIGINT AS n_values,
           count(text) AS n_distinct, coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
    FROM (SELECT table_name, column_name, text, count(*) AS n FROM raw_cells GROUP BY ALL)
    GROUP BY ALL
), divided AS (
    SELECT *, 10000 * n_values // n_rows AS hundredths, 2 * (10000 * n_values % n_rows) AS twice_rest FROM measured
)
SELECT table_name, column_name, n_rows, n_rows - n_values AS n_null, n_distinct, top_count,
       (hundredths + (twice_rest > n_rows OR (twice_rest = n_rows AND hundredths % 2 = 1))::INT) / 100 AS fill_rate,
       n_distinct > 0.95 * n_rows AS is_id_like,
       n_distinct = 1 AS is_constant,
       n_distinct > 1 AND top_count > 0.99 * n_values AS is_near_constant
FROM divided

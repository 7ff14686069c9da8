-- uses: raw_cells
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       CASE WHEN min(stored_as) = 'VARCHAR' THEN coalesce(sum(length(text)), 0)::BIGINT END AS n_chars
FROM raw_cells
GROUP BY table_name, column_name

-- uses: dated_amounts
WITH curves AS (
    SELECT column_name,
           count(*) FILTER (NOT is_after) OVER (PARTITION BY column_name ORDER BY value) AS before_so_far,
           count(*) FILTER (is_after) OVER (PARTITION BY column_name ORDER BY value) AS after_so_far,
           count(*) FILTER (NOT is_after) OVER (PARTITION BY column_name) AS n_before,
           count(*) FILTER (is_after) OVER (PARTITION BY column_name) AS n_after
    FROM dated_amounts
), gaps AS (
    SELECT column_name, coalesce(max(n_before), 0) AS n_before, coalesce(max(n_after), 0) AS n_after,
           max(abs(before_so_far / nullif(n_before, 0) - after_so_far / nullif(n_after, 0))) AS statistic
    FROM unnest(['total_premium', 'final_premium', 'sum_insured']) AS names (column_name)
    LEFT JOIN curves USING (column_name)
    GROUP BY column_name
), summed AS (
    SELECT *, statistic * sqrt(n_before * n_after / (n_before + n_after)) AS distance,
           2 * list_sum([pow(-1, j - 1) * exp(-2 * j * j * distance * distance) FOR j IN range(1, 201)]) AS series
    FROM gaps
)
SELECT column_name, n_before, n_after, statistic,
       CASE WHEN distance < 0.1 THEN 1 WHEN series < 1e-12 THEN 0 ELSE series END AS p_value
FROM summed

-- uses: policies
WITH amounts AS (
    UNPIVOT (SELECT product_id, total_premium, final_premium, sum_insured FROM policies)
    ON total_premium, final_premium, sum_insured INTO NAME column_name VALUE value
), fences AS (
    SELECT product_id, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM amounts
    GROUP BY product_id, column_name
)
SELECT fences.*, count(*) AS n_values, count(*) FILTER (value NOT BETWEEN lower_bound AND upper_bound) AS n_outliers
FROM amounts JOIN fences USING (product_id, column_name)
GROUP BY ALL

-- uses: purchases
WITH medians AS (
    SELECT product_id, median(total_premium) AS median_premium
    FROM purchases
    WHERE issue_date < DATE '2025-07-01'
    GROUP BY product_id
)
SELECT product_id, coalesce(if(is_policy = 'D', product_name, NULL), product_id::VARCHAR) AS product_name,
       median_premium,
       coalesce((median_premium - min(median_premium) OVER ())
                / nullif(max(median_premium) OVER () - min(median_premium) OVER (), 0), 0) AS business_value
FROM medians LEFT JOIN product_types USING (product_id)

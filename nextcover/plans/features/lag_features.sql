-- uses: purchases
SELECT client_id, offer_id,
       lag(product_id, 1) OVER history AS prev_product_1,
       lag(product_id, 2) OVER history AS prev_product_2,
       lag(product_id, 3) OVER history AS prev_product_3,
       coalesce(product_id = prev_product_1, false) AS match_1, coalesce(product_id = prev_product_2, false) AS match_2,
       first_value(product_id) OVER history AS first_product_id,
       1 / (1 + coalesce(issue_date - lag(issue_date) OVER history, 999)) AS recency_weight,
       exp(-0.01 * coalesce(issue_date - lag(issue_date) OVER history, 999)) AS recency_exp
FROM purchases
WINDOW history AS (PARTITION BY client_id ORDER BY place)
QUALIFY place < n_total

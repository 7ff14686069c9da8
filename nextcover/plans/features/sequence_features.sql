-- uses: purchases
WITH placed AS (
    SELECT client_id, offer_id, place - 1 AS n_before,
           row_number() OVER same_product - 1 AS n_same_before,
           count(DISTINCT product_id) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS n_products_before,
           (issue_date - lag(issue_date) OVER history)::INT AS days_since_last,
           (issue_date - lag(issue_date) OVER same_product)::INT AS gap
    FROM purchases
    WHERE n_total >= 2
    WINDOW history AS (PARTITION BY client_id ORDER BY place),
           same_product AS (PARTITION BY client_id, product_id ORDER BY place)
)
SELECT * EXCLUDE (gap),
       n_products_before / (n_before + 1) AS cross_sell_ratio, (n_same_before + 1) / (n_before + 1) AS affinity,
       coalesce(gap, 9999) AS days_since_same, gap IS NULL AS same_missing,
       coalesce(gap BETWEEN 330 AND 400, false) AS is_annual, coalesce(gap BETWEEN 150 AND 200, false) AS is_semi_annual
FROM placed

-- The columns of point_in_time_lookups before the embedding, with the past worked out anew for every date.
-- uses: purchases, products
WITH past AS (
    SELECT day, client_id, product_id, issue_date,
           lag(product_id) OVER (PARTITION BY day, client_id ORDER BY place) AS previous_id
    FROM (SELECT DISTINCT issue_date AS day FROM purchases) JOIN purchases ON issue_date < day
    QUALIFY count(*) OVER (PARTITION BY day, client_id) >= 2
), sizes AS (
    SELECT day, count(*) AS n_past, max(issue_date) AS latest FROM past GROUP BY day
), popular AS (
    SELECT day, product_id AS candidate_id, count(*) AS n FROM past GROUP BY ALL
), moves AS (
    SELECT day, previous_id AS current_id, product_id AS candidate_id,
           sum(pow(2, -(latest - issue_date) / 365)) AS weight,
           weight / sum(weight) OVER (PARTITION BY day, previous_id) AS prob
    FROM past JOIN sizes USING (day)
    GROUP BY day, previous_id, product_id
)
SELECT client_id, offer_id, candidate_id, coalesce(n_past, 0) AS n_past, coalesce(n / n_past, 0) AS popularity,
       coalesce(prob, 0) AS transition_prob
FROM (
    SELECT client_id, offer_id, issue_date AS day, purchases.product_id AS current_id,
           products.product_id AS candidate_id
    FROM purchases, products
)
LEFT JOIN sizes USING (day) LEFT JOIN popular USING (day, candidate_id)
LEFT JOIN moves USING (day, current_id, candidate_id)

-- uses: purchases
WITH history AS (SELECT * FROM purchases WHERE place < n_total),
targets AS (SELECT client_id, product_id AS target_product_id FROM purchases WHERE place = n_total),
per_product AS (
    SELECT client_id, product_id, target_product_id, count(*) AS n_held,
           coalesce(sum(final_premium), 0) AS premium, coalesce(sum(sum_insured), 0) AS cover
    FROM history JOIN targets USING (client_id)
    GROUP BY ALL
), per_client AS (
    SELECT client_id, count(*) AS n_history, count(DISTINCT product_id) AS n_products,
           coalesce(sum(final_premium), 0) AS premium_all, coalesce(sum(sum_insured), 0) AS cover_all,
           bool_or(has_claim) AS any_claim
    FROM history
    GROUP BY client_id
)
SELECT * FROM per_product JOIN per_client USING (client_id)

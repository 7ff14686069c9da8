-- uses: purchases, products, anchor_holdings
WITH train AS (
    SELECT client_id, product_id, place < count(*) OVER client AS is_held,
           arg_max(product_id, place) OVER client AS next_id
    FROM purchases
    WHERE issue_date < DATE '2025-07-01'
    WINDOW client AS (PARTITION BY client_id)
), chances AS (
    SELECT product_id AS held_id, next_id,
           count(DISTINCT client_id) / sum(count(DISTINCT client_id)) OVER (PARTITION BY product_id) AS chance
    FROM train
    WHERE is_held
    GROUP BY product_id, next_id
)
SELECT client_id, offer_id, product_id AS candidate_id, coalesce(max(chance), 0) AS score
FROM (SELECT * FROM anchor_holdings, products)
LEFT JOIN chances ON next_id = product_id AND list_contains(held, held_id)
GROUP BY ALL

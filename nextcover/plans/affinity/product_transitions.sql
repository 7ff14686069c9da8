-- uses: purchases
WITH pairs AS (
    SELECT a.product_id AS from_product_id, b.product_id AS to_product_id, count(*) AS n_pairs,
           sum(pow(2, -((SELECT max(issue_date) FROM purchases) - b.issue_date) / 365)) AS weight
    FROM purchases AS a JOIN purchases AS b ON b.client_id = a.client_id AND b.place = a.place + 1
    GROUP BY a.product_id, b.product_id
)
SELECT *, weight / sum(weight) OVER leaving AS decayed_prob,
       CASE WHEN from_product_id <> to_product_id
            THEN n_pairs / sum(n_pairs) FILTER (from_product_id <> to_product_id) OVER leaving END AS switch_prob
FROM pairs
WINDOW leaving AS (PARTITION BY from_product_id)

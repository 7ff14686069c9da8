-- uses: purchases
WITH train AS (SELECT * FROM purchases WHERE issue_date < DATE '2025-07-01')
SELECT client_id, offer_id, known.product_id,
       (SELECT count(*) FROM train WHERE client_id = purchases.client_id AND product_id = known.product_id) AS n_train,
       client_id NOT IN (SELECT client_id FROM train) AS is_new_client
FROM purchases, (SELECT DISTINCT product_id FROM train) AS known
WHERE issue_date >= DATE '2025-07-01' AND issue_date < DATE '2025-10-01'

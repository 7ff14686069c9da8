-- uses: purchases, products
WITH candidates AS (
    SELECT client_id, offer_id, issue_date, place, products.product_id AS candidate_id,
           products.product_id = purchases.product_id AS same_as_current
    FROM purchases, products
    WHERE place_in_day <= 7
)
SELECT c.client_id, c.offer_id, candidate_id, same_as_current, count(earlier.place) AS n_before,
       n_before + same_as_current::INT AS n_including, n_before = 0 AS never_had,
       coalesce(c.issue_date - max(earlier.issue_date), 0)::INT AS days_since
FROM candidates AS c
LEFT JOIN purchases AS earlier
  ON earlier.client_id = c.client_id AND earlier.product_id = candidate_id AND earlier.place < c.place
GROUP BY c.client_id, c.offer_id, c.issue_date, candidate_id, same_as_current

-- The first offer of each issued policy, if it has a product and a date.
SELECT *
FROM offers
WHERE offer_id IN (SELECT min(offer_id) FROM offers WHERE policy_id <> 0 GROUP BY policy_id)
  AND product_id IS NOT NULL AND issue_date IS NOT NULL

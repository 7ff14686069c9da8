-- uses: purchases
SELECT x.product_id, y.product_id AS prior_product_id, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY x.product_id) AS prob
FROM purchases AS x
JOIN purchases AS y ON y.client_id = x.client_id AND y.product_id <> x.product_id AND y.issue_date <= x.issue_date
GROUP BY x.product_id, y.product_id

-- uses: purchases
SELECT client_id, product_id, count(*) AS n_purchases, count(*) / max(n_total) AS share,
       count(*) OVER (PARTITION BY client_id) AS n_products,
       count(*) OVER () / (SELECT count(DISTINCT client_id) * count(DISTINCT product_id) FROM purchases) AS density
FROM purchases
GROUP BY client_id, product_id

-- uses: purchases
WITH owners AS (
    SELECT client_id, product_id, n_total, avg(total_premium) OVER (PARTITION BY client_id) AS own_mean
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY client_id, product_id) = 1
)
SELECT product_id, count(*) AS n_owners,
       (SELECT count(DISTINCT broker_id) FROM purchases WHERE product_id = owners.product_id) AS n_brokers,
       avg(n_total) AS mean_purchases, avg(own_mean) AS mean_premium,
       count(*) FILTER (owner_type = 1) / count(*) AS person_share, count(licence_date) / count(*) AS licence_share
FROM owners LEFT JOIN client_master USING (client_id)
GROUP BY product_id

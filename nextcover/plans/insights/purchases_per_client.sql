-- uses: purchases
SELECT n_total AS n_purchases, count(*) AS n_clients, count(*) / sum(count(*)) OVER () AS client_share,
       sum(count(*)) OVER (ORDER BY n_total DESC)::BIGINT AS n_at_least,
       sum(n_total) / (SELECT count(*) FROM purchases) AS purchase_share, min(client_id) AS lowest_client_id
FROM purchases
WHERE place = 1
GROUP BY n_total

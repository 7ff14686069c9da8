-- The neighbour score of every product that each buyer lacks.
-- uses: similar_clients, portfolios, products
WITH summed AS (
    SELECT client_id, product_id, sum(similarity) AS raw, max(raw) OVER (PARTITION BY client_id) AS highest
    FROM (
        SELECT similar_clients.client_id, similarity, unnest(portfolio) AS product_id
        FROM similar_clients JOIN portfolios ON portfolios.client_id = neighbour_id
    )
    GROUP BY client_id, product_id
)
SELECT client_id, product_id, coalesce(raw / nullif(highest, 0), 0) AS score
FROM (SELECT * FROM portfolios, products WHERE NOT list_contains(portfolio, product_id))
LEFT JOIN summed USING (client_id, product_id)

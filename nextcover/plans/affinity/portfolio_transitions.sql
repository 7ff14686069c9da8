-- uses: purchases
WITH observed AS (
    SELECT array_to_string(list_sort(list(DISTINCT product_id) FILTER (place < n_total)), ',') AS portfolio,
           arg_max(product_id, place) AS next_product_id
    FROM purchases
    WHERE n_total >= 2
    GROUP BY client_id
)
SELECT portfolio, next_product_id, count(*) AS n_clients, count(*) / sum(count(*)) OVER (PARTITION BY portfolio) AS prob
FROM observed
GROUP BY portfolio, next_product_id

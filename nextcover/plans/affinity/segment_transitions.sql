-- uses: prepare_purchases
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY age_bucket, owner_type, municipality, from_product_id) AS prob
FROM (
    SELECT *, count(*) AS n_pairs
    FROM (
        SELECT age_bucket, owner_type, municipality, product_id AS from_product_id,
               lead(product_id) OVER (PARTITION BY client_id ORDER BY issue_date, offer_id) AS to_product_id
        FROM prepare_purchases
    )
    WHERE to_product_id IS NOT NULL
    GROUP BY ALL
)

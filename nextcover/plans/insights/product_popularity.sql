-- uses: purchases, products, first_party_details
WITH located AS (
    SELECT municipality, product_id, issue_date < DATE '2025-07-01' AS is_train
    FROM purchases JOIN first_party_details USING (client_id)
), counted AS (
    SELECT municipality, product_id,
           (SELECT count(*) FROM located AS l
            WHERE is_train AND l.municipality = regions.municipality AND l.product_id = products.product_id) AS n_train,
           (SELECT count(*) FROM located AS l WHERE is_train AND l.municipality = regions.municipality) AS in_region,
           (SELECT coalesce(avg((l.product_id = products.product_id)::INT), 0) FROM located AS l WHERE is_train)
               AS global_share
    FROM (SELECT DISTINCT municipality FROM located WHERE municipality IS NOT NULL) AS regions, products
)
SELECT municipality, product_id, n_train, global_share,
       if(n_train = 0, global_share, n_train / in_region) AS regional_share
FROM counted

-- uses: label_sessions, purchases
WITH queries AS (
    SELECT client_id, offer_id, count(*) AS n_positives, bool_or(is_renewal) AS is_renewal
    FROM label_sessions
    WHERE is_anchor
    GROUP BY client_id, offer_id
)
SELECT product_id, count(*) AS n_queries, avg(is_renewal::INT) AS renewal_share,
       avg(n_positives) AS mean_positives, max(n_positives) AS max_positives
FROM queries JOIN purchases USING (client_id, offer_id)
GROUP BY product_id

-- uses: holders
WITH described AS (
    SELECT product_id, coalesce(policy_id <> 0, false) AS is_converted,
           (SELECT count(*) FROM offer_parties WHERE offer_id = offers.offer_id) AS n_parties,
           (SELECT count(*) FROM holders WHERE offer_id = offers.offer_id) AS n_holders,
           offer_id IN (SELECT offer_id FROM holders ANTI JOIN client_master USING (client_id)) AS has_unknown
    FROM offers
)
SELECT product_id, is_converted, count(*) AS n_offers,
       count(*) FILTER (n_parties = 0) AS n_without_party,
       count(*) FILTER (n_holders = 0) AS n_without_holder,
       count(*) FILTER (n_holders >= 2) AS n_several_holders,
       count(*) FILTER (has_unknown) AS n_unknown_holder,
       sum(greatest(n_parties, 1))::BIGINT AS n_joined_rows
FROM described
GROUP BY ALL

WITH groups (table_name, key_columns, n) AS (
    SELECT 'offers', 'policy_id', count(*) FROM offers GROUP BY policy_id
    UNION ALL
    SELECT 'offers', 'holder_national_id,product_id,issue_date', count(*)
    FROM offers GROUP BY holder_national_id, product_id, issue_date
    UNION ALL
    SELECT 'offer_parties', 'offer_id', count(*) FROM offer_parties GROUP BY offer_id
    UNION ALL
    SELECT 'offer_parties', 'client_id,offer_id,role_id', count(*)
    FROM offer_parties GROUP BY client_id, offer_id, role_id
    UNION ALL
    SELECT 'offer_parties', '*', n FROM (SELECT *, count(*) AS n FROM offer_parties GROUP BY ALL)
    UNION ALL
    SELECT 'client_master', 'national_id', count(*) FROM client_master GROUP BY national_id
)
SELECT table_name, key_columns, sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS n_surplus,
       count(*) FILTER (n > 1) AS n_repeated_keys, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_rows_involved,
       sum(n - 1) / sum(n) AS surplus_rate
FROM groups
GROUP BY ALL

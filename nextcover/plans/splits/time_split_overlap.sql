-- uses: purchases
WITH rules AS (
    SELECT 'fixed' AS split_rule, DATE '2025-06-30' AS last_day
    UNION ALL
    SELECT 'quantile', list(issue_date ORDER BY issue_date)[4 * (count(*) - 1) // 5 + 1] FROM purchases
), counted AS (
    SELECT split_rule, entity, if(entity = 'client', client_id, product_id) AS entity_id,
           count(*) FILTER (issue_date <= last_day) AS n_train, count(*) FILTER (issue_date > last_day) AS n_val
    FROM purchases, rules, unnest(['client', 'product']) AS entities (entity)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_train > 0 AND n_val > 0 THEN 'both' WHEN n_train > 0 THEN 'train_only'
            ELSE 'val_only' END AS presence,
       n_val / nullif(sum(n_val) OVER (PARTITION BY split_rule, entity), 0) AS val_share
FROM counted

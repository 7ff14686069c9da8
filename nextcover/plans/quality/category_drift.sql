-- uses: policies
WITH codes AS (
    UNPIVOT (
        SELECT issue_date < DATE '2025-07-01' AS is_train,
               COLUMNS(['product_id', 'branch_id', 'holder_canton', 'holder_owner_type', 'payment_method'])::VARCHAR
        FROM policies
    ) ON COLUMNS(* EXCLUDE (is_train)) INTO NAME column_name VALUE category
), shared AS (
    SELECT column_name, count(*) FILTER (is_train) AS in_train, count(*) FILTER (NOT is_train) AS in_val,
           in_train / sum(in_train) OVER (PARTITION BY column_name) AS train_share,
           in_val / sum(in_val) OVER (PARTITION BY column_name) AS val_share
    FROM codes
    GROUP BY column_name, category
)
SELECT column_name, sum(in_train)::BIGINT AS n_train, sum(in_val)::BIGINT AS n_val,
       avg(abs(train_share - val_share)) FILTER (in_train > 0 AND in_val > 0) AS drift
FROM shared
GROUP BY column_name

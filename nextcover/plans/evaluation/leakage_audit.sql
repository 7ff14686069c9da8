-- uses: scores
WITH measured AS (
    SELECT fold, avg(label) AS label_rate,
           avg(label) FILTER (times_held > 0) AS label_rate_held,
           avg(label) FILTER (times_held = 0) AS label_rate_not_held,
           avg((candidate_id = current_product_id)::INT) FILTER (label = 1) AS renewal_share,
           avg((days_since_held IS NULL)::INT) FILTER (times_held > 0) AS held_without_date,
           corr(times_held, label) AS corr_times_held,
           corr(n_policies, label) AS corr_n_policies,
           corr(days_since_held, label) AS corr_days_since_held,
           corr(transition_score, label) AS corr_transition_score,
           corr((candidate_id = current_product_id)::INT, label) AS corr_same_as_current
    FROM scores
    GROUP BY fold
)
SELECT fold, measure, if(isnan(value), NULL, value) AS value
FROM measured UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (fold))))

-- uses: purchases
WITH measures AS (
    SELECT if(issue_date < DATE '2025-07-01', 'train', 'later') AS split, client_id,
           count(*)::DOUBLE AS n_purchases, count(DISTINCT product_id)::DOUBLE AS n_products,
           avg(total_premium) AS mean_premium, avg(sum_insured) AS mean_cover,
           sum(has_claim::INT)::DOUBLE AS n_claims, max(has_debt::INT)::DOUBLE AS any_debt,
           (max(issue_date) - min(issue_date)) / 365 AS years_active
    FROM purchases
    GROUP BY ALL
), limited AS (
    SELECT *, quantile_cont(measure, 0.99) FILTER (split = 'train') OVER (PARTITION BY feature) AS cap
    FROM measures UNPIVOT INCLUDE NULLS (measure FOR feature IN (COLUMNS(* EXCLUDE (split, client_id))))
), capped AS (
    SELECT split, client_id, feature, coalesce(if(feature LIKE 'mean%' AND measure > cap, cap, measure), 0) AS value
    FROM limited
), fitted AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM capped
    WHERE split = 'train'
    GROUP BY feature
)
SELECT capped.*, (value - mean) / if(deviation = 0, 1, deviation) AS z_score FROM capped JOIN fitted USING (feature)

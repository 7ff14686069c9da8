-- uses: purchases
WITH span AS (SELECT min(issue_date) AS start, ((max(issue_date) - min(issue_date)) // 5)::INT AS step FROM purchases),
sided AS (
    SELECT fold, client_id, issue_date, start + fold * step AS cutoff, cutoff + step AS val_end,
           issue_date >= cutoff AND issue_date < val_end AS is_val,
           min(issue_date) OVER (PARTITION BY client_id) < cutoff AS is_known
    FROM purchases, span, unnest([1, 2, 3, 4]) AS folds (fold)
)
SELECT fold, cutoff, val_end, count(*) FILTER (issue_date < cutoff) AS n_train, count(*) FILTER (is_val) AS n_val,
       count(DISTINCT client_id) FILTER (is_val) AS n_val_clients,
       count(DISTINCT client_id) FILTER (is_val AND is_known) AS n_known_clients,
       avg(is_known::INT) FILTER (is_val) AS known_share, n_train >= 500 AND n_val >= 100 AS is_usable
FROM sided
GROUP BY fold, cutoff, val_end

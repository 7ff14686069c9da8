-- uses: purchases
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(issue_date)), max(issue_date) - INTERVAL 3 MONTH,
                                  INTERVAL 1 MONTH))::DATE AS cutoff,
           min(issue_date) + INTERVAL 6 MONTH AS earliest
    FROM purchases
), cutoffs AS (
    SELECT cutoff, (cutoff + INTERVAL 3 MONTH)::DATE AS val_end
    FROM months
    WHERE cutoff >= earliest
    QUALIFY row_number() OVER (ORDER BY cutoff) % 3 = 1
), sided AS (
    SELECT *, issue_date < cutoff AS is_train, issue_date >= cutoff AND issue_date < val_end AS is_val
    FROM cutoffs, purchases
), sized AS (
    SELECT cutoff, val_end, count(*) FILTER (is_train) AS n_train, count(*) FILTER (is_val) AS n_val,
           count(*) FILTER (is_val AND place_in_day = 1) AS n_sessions, n_train >= 500 AND n_val >= 100 AS is_fold
    FROM sided
    GROUP BY cutoff, val_end
), drifts AS (
    SELECT cutoff, avg(difference) AS drift
    FROM (
        SELECT cutoff, abs(count(*) FILTER (is_train) / n_train - count(*) FILTER (is_val) / n_val) AS difference
        FROM sided JOIN sized USING (cutoff)
        GROUP BY cutoff, n_train, n_val, product_id
        HAVING bool_or(is_train) AND bool_or(is_val)
    )
    GROUP BY cutoff
)
SELECT cutoff, val_end, if(is_fold, count(*) FILTER (is_fold) OVER (ORDER BY cutoff), NULL)::INT AS fold,
       n_train, n_val, n_sessions,
       coalesce(fold >= 2 AND fold = count(*) FILTER (is_fold) OVER (), false) AS is_holdout, drift,
       CASE WHEN NOT is_fold THEN 'too_small' WHEN is_holdout THEN 'holdout' WHEN n_sessions < 300 THEN 'few_sessions'
            WHEN drift > 0.10 THEN 'drift' ELSE 'tune' END AS gate
FROM sized LEFT JOIN drifts USING (cutoff)

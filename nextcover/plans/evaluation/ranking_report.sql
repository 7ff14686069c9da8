-- uses: query_results
WITH measured AS (
    SELECT fold, metric, count(*) AS n_queries, fold < (SELECT max(fold) FROM query_results) AS is_tuning,
           avg(CASE WHEN metric = 'ndcg3' THEN ndcg3 WHEN metric = 'ndcg5' THEN ndcg5
                    WHEN best_rank <= right(metric, 1)::INT THEN if(metric LIKE 'hr%', 1, 1 / best_rank)
                    ELSE 0 END) AS value
    FROM query_results, unnest(['hr1', 'hr3', 'hr5', 'mrr3', 'mrr5', 'ndcg3', 'ndcg5']) AS metrics (metric)
    GROUP BY fold, metric
)
SELECT fold, metric, n_queries, value,
       avg(value) FILTER (is_tuning) OVER (PARTITION BY metric) AS cv_mean,
       stddev_samp(value) FILTER (is_tuning) OVER (PARTITION BY metric) AS cv_stddev,
       fold IN (SELECT fold FROM measured WHERE is_tuning AND metric = 'hr3' ORDER BY value DESC, fold LIMIT 1)
           AS is_best_fold
FROM measured

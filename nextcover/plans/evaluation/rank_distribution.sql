-- uses: query_results
SELECT DISTINCT fold, best_rank, count(*) OVER (PARTITION BY fold, best_rank) AS n_queries,
       n_queries / count(*) OVER in_fold AS share, cume_dist() OVER (in_fold ORDER BY best_rank) AS cumulative_share,
       avg(best_rank) OVER in_fold AS mean_rank, median(best_rank) OVER in_fold AS median_rank
FROM query_results
WHERE best_rank IS NOT NULL
WINDOW in_fold AS (PARTITION BY fold)

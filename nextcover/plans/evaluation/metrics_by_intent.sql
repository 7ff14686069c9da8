-- uses: query_results
WITH measured AS (
    SELECT fold, count(*) FILTER (is_renewal) AS n_renewal, count(*) FILTER (NOT is_renewal) AS n_cross,
           avg((best_rank <= 1)::INT) AS hr1, avg((best_rank <= 3)::INT) AS hr3,
           coalesce(avg((best_rank <= 1)::INT) FILTER (is_renewal), 0) AS renewal_hr1,
           coalesce(avg((best_rank <= 3)::INT) FILTER (is_renewal), 0) AS renewal_hr3,
           coalesce(avg((best_rank <= 1)::INT) FILTER (NOT is_renewal), 0) AS cross_hr1,
           coalesce(avg((best_rank <= 3)::INT) FILTER (NOT is_renewal), 0) AS cross_hr3,
           avg(ndcg3) AS ndcg3
    FROM query_results
    WHERE best_rank IS NOT NULL
    GROUP BY fold
)
SELECT *,
       if(n_cross <= 10, ndcg3,
          0.4 * hr1 + 0.2 * (cross_hr1 + renewal_hr1 + ndcg3) - 0.3 * greatest(0, renewal_hr1 - cross_hr1 - 0.15))
           AS objective,
       0.4 * hr3 + 0.6 * ndcg3 AS simple_objective
FROM measured

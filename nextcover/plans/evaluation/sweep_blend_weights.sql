-- uses: scores
WITH ranked AS (
    SELECT fold, model_percent, query_id, label,
           row_number() OVER (
               PARTITION BY model_percent, query_id
               ORDER BY round((model_percent * norm_a + (100 - model_percent) * norm_transition) / 100, 9) DESC,
               candidate_id
           ) AS rank
    FROM scores, unnest([30, 50, 70, 90]) AS grid (model_percent)
), measured AS (
    SELECT fold, model_percent, avg(if(best <= 1, 1, 0)) AS hr1, avg(if(best <= 3, 1, 0)) AS hr3,
           avg(if(best <= 5, 1, 0)) AS hr5, avg(if(best <= 5, 1 / best, 0)) AS mrr5
    FROM (SELECT fold, model_percent, query_id, min(rank) FILTER (label = 1) AS best FROM ranked GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY fold ORDER BY hr3 DESC, model_percent) = 1 AS is_best FROM measured

-- uses: fold_rows, temporal_folds
WITH ranked AS (
    SELECT *, row_number() OVER (query ORDER BY round(transition_prob, 9) DESC, candidate_id) AS rank,
              row_number() OVER (query ORDER BY label DESC) AS ideal
    FROM fold_rows
    WHERE split = 'val'
    WINDOW query AS (PARTITION BY fold, client_id, offer_id)
), queries AS (
    SELECT fold, min(rank) FILTER (label = 1) AS best,
           sum(if(rank <= 3, label / log2(rank + 1), 0)) / sum(if(ideal <= 3, label / log2(ideal + 1), 0)) AS ndcg3,
           sum(if(rank <= 5, label / log2(rank + 1), 0)) / sum(if(ideal <= 5, label / log2(ideal + 1), 0)) AS ndcg5
    FROM ranked
    GROUP BY fold, client_id, offer_id
)
SELECT fold, cutoff, is_holdout, count(best) AS n_queries,
       avg((best <= 1)::INT) AS hr1, avg((best <= 3)::INT) AS hr3, avg((best <= 5)::INT) AS hr5,
       avg((best <= 3)::INT / best) AS mrr3, avg((best <= 5)::INT / best) AS mrr5, avg(ndcg3) AS ndcg3,
       avg(ndcg5) AS ndcg5
FROM temporal_folds LEFT JOIN queries USING (fold)
WHERE fold IS NOT NULL
GROUP BY fold, cutoff, is_holdout

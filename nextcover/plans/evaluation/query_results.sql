-- Each query's first positive rank and NDCG under the model's score.
-- uses: scores
SELECT fold, query_id, min(rank_a) FILTER (label = 1) AS best_rank,
       bool_or(label = 1 AND candidate_id = current_product_id) AS is_renewal,
       sum(if(rank_a <= 3, label / log2(rank_a + 1), 0)) / nullif(sum(if(ideal <= 3, label / log2(ideal + 1), 0)), 0)
           AS ndcg3,
       sum(if(rank_a <= 5, label / log2(rank_a + 1), 0)) / nullif(sum(if(ideal <= 5, label / log2(ideal + 1), 0)), 0)
           AS ndcg5
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY label DESC) AS ideal FROM scores)
GROUP BY fold, query_id

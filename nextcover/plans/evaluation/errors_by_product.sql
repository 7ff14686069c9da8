-- uses: scores
SELECT fold, candidate_id, coalesce(max(product_name) FILTER (is_policy = 'D'), candidate_id::VARCHAR) AS product_name,
       count(*) FILTER (label = 1) AS n_actual, count(*) FILTER (rank_a = 1) AS n_top1,
       count(*) FILTER (label = 1 AND rank_a <> 1) AS n_missed,
       count(*) FILTER (label <> 1 AND rank_a = 1) AS n_wrong_top1
FROM scores LEFT JOIN product_types ON product_id = candidate_id
WHERE query_id IN (SELECT query_id FROM scores WHERE label = 1)
GROUP BY fold, candidate_id

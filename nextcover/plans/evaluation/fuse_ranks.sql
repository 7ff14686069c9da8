-- uses: scores
SELECT *, 0.5 / (60 + rank_a) + 0.5 / (60 + rank_b) AS fused,
       row_number() OVER (PARTITION BY query_id ORDER BY round(fused, 12) DESC, candidate_id)::INT AS rank
FROM (
    SELECT query_id, candidate_id, rank_a,
           row_number() OVER (PARTITION BY query_id ORDER BY score_b DESC NULLS LAST, candidate_id)::INT AS rank_b
    FROM scores
)

-- uses: scores
SELECT query_id, candidate_id, norm_a, norm_transition, 0.3 * norm_a + 0.7 * norm_transition AS blended,
       row_number() OVER (PARTITION BY query_id ORDER BY round(blended, 9) DESC, candidate_id)::INT AS rank,
       weight / sum(weight) OVER (PARTITION BY query_id) AS softmax_a
FROM (SELECT *, exp(score_a - max(score_a) OVER (PARTITION BY query_id)) AS weight FROM scores)

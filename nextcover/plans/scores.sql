-- The evaluation log without repeats, with each candidate's rank by the model and its rescaled scores.
SELECT *,
       row_number() OVER (PARTITION BY query_id ORDER BY score_a DESC NULLS LAST, candidate_id)::INT AS rank_a,
       coalesce((score_a - min(score_a) OVER query) / nullif(max(score_a) OVER query - min(score_a) OVER query, 0), 0)
           AS norm_a,
       coalesce((transition_score - min(transition_score) OVER query)
                / nullif(max(transition_score) OVER query - min(transition_score) OVER query, 0), 0) AS norm_transition
FROM (SELECT DISTINCT * FROM ranker_scores)
WINDOW query AS (PARTITION BY query_id)

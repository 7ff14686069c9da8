-- uses: scores
WITH known AS (SELECT * FROM scores WHERE score_a IS NOT NULL),
duels AS (
    SELECT candidate_id, avg((sign(positive.score_a - negative.score_a) + 1) / 2) AS auc
    FROM known AS positive JOIN known AS negative USING (candidate_id)
    WHERE positive.label = 1 AND negative.label = 0
    GROUP BY candidate_id
)
SELECT candidate_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative, auc,
       avg(auc) OVER () AS mean_auc
FROM known LEFT JOIN duels USING (candidate_id)
GROUP BY candidate_id, auc

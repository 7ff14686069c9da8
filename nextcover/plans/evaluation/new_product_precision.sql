-- uses: scores
WITH unowned AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank_a) AS rank FROM scores WHERE times_held = 0
), duels AS (
    SELECT query_id, avg((sign(positive.score_a - negative.score_a) + 1) / 2) AS auc
    FROM unowned AS positive JOIN unowned AS negative USING (query_id)
    WHERE positive.label = 1 AND negative.label = 0
    GROUP BY query_id
), queries AS (
    SELECT fold, query_id, count(*) FILTER (rank <= 3) / 3 AS hits FROM unowned WHERE label = 1 GROUP BY ALL
)
SELECT fold, count(*) AS n_queries, avg(hits) AS precision3, avg(auc) AS mean_auc
FROM queries LEFT JOIN duels USING (query_id)
GROUP BY fold

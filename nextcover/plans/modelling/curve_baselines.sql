-- What ranker_learning_curves returns without any tree: each part's size, its round 0, and the NDCG of popularity.
-- uses: build_ranking_dataset, purchases
WITH dated AS (
    SELECT *, row_number() OVER (query ORDER BY candidate_id) AS by_id,
           row_number() OVER (query ORDER BY popularity DESC, candidate_id) AS by_popularity,
           row_number() OVER (query ORDER BY label DESC) AS ideally
    FROM build_ranking_dataset JOIN (SELECT client_id, offer_id, issue_date FROM purchases) USING (client_id, offer_id)
    WINDOW query AS (PARTITION BY client_id, offer_id)
), queries AS (
    SELECT split, issue_date, max(if(by_id = 1, label, 0)) AS hr1,
           sum(label / log2(ideally + 1)) FILTER (ideally <= 3) AS best,
           sum(label / log2(by_id + 1)) FILTER (by_id <= 3) / best AS ndcg3,
           sum(label / log2(by_popularity + 1)) FILTER (by_popularity <= 3) / best AS popularity_ndcg3
    FROM dated
    GROUP BY client_id, offer_id, split, issue_date
), fitted AS (
    SELECT list(issue_date ORDER BY issue_date)[4 * (count(*) - 1) // 5 + 1] AS last_day
    FROM queries WHERE split = 'train'
)
SELECT CASE WHEN split = 'val' THEN 'val' WHEN issue_date <= last_day THEN 'fit' ELSE 'tail' END AS part,
       count(*) AS n_queries, avg(hr1) AS first_hr1, avg(ndcg3) AS first_ndcg3,
       avg(popularity_ndcg3) AS popularity_ndcg3
FROM queries, fitted
GROUP BY ALL

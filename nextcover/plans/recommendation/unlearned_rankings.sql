-- The rows of compare_recommenders for the two recommenders that fit no model.
-- uses: purchases
WITH train AS (
    FROM purchases
    WHERE issue_date <= (SELECT list(issue_date ORDER BY issue_date)[4 * (count(*) - 1) // 5 + 1] FROM purchases)
), owners AS (
    SELECT client_id, list(DISTINCT product_id) AS portfolio FROM train GROUP BY ALL
), nearest AS (
    SELECT a.client_id, b.portfolio,
           len(list_intersect(a.portfolio, b.portfolio)) / sqrt(len(a.portfolio) * len(b.portfolio)) AS similarity
    FROM owners AS a JOIN owners AS b ON a.client_id <> b.client_id
    QUALIFY row_number() OVER (PARTITION BY a.client_id ORDER BY round(similarity, 9) DESC, b.client_id) <= 50
), votes AS (
    SELECT client_id, product_id, sum(similarity) AS raw, max(raw) OVER (PARTITION BY client_id) AS highest
    FROM (SELECT client_id, similarity, unnest(portfolio) AS product_id FROM nearest)
    GROUP BY client_id, product_id
), ranked AS (
    SELECT recommender, client_id, product_id, coalesce(is_bought, false) AS is_positive,
           if(recommender = 'popularity', n, coalesce(raw / nullif(highest, 0), 0)) AS score,
           row_number() OVER by_score AS rank, count_if(is_positive) OVER by_score AS positives_ahead
    FROM (
        FROM owners, (SELECT product_id, count(*) AS n FROM train GROUP BY ALL),
             unnest(['popularity', 'neighbours']) AS names (recommender)
        WHERE NOT list_contains(portfolio, product_id)
    )
    LEFT JOIN votes USING (client_id, product_id)
    LEFT JOIN (SELECT DISTINCT client_id, product_id, true AS is_bought FROM purchases) USING (client_id, product_id)
    WINDOW by_score AS (PARTITION BY recommender, client_id ORDER BY round(score, 9) DESC, product_id)
)
SELECT recommender, client_id, count(*) FILTER (is_positive) AS n_positives, list(product_id ORDER BY rank) AS ranking,
       count(*) FILTER (is_positive AND rank <= 3) / 3 AS precision3, bool_or(is_positive AND rank <= 5) AS is_hit,
       avg(positives_ahead) FILTER (NOT is_positive) / n_positives AS auc
FROM ranked
GROUP BY recommender, client_id
HAVING n_positives BETWEEN 1 AND count(*) - 1

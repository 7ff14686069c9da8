-- uses: portfolios, products
WITH masked AS (
    SELECT client_id, if(len(portfolio) >= 2, portfolio[-1], NULL) AS hidden_product_id,
           if(len(portfolio) >= 2, portfolio[:-2], portfolio) AS kept
    FROM portfolios
), neighbours AS (
    SELECT a.client_id, b.kept AS theirs,
           len(list_intersect(a.kept, b.kept)) / sqrt(len(a.kept) * len(b.kept)) AS similarity
    FROM masked AS a JOIN masked AS b ON a.client_id <> b.client_id
    WHERE a.hidden_product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.client_id ORDER BY round(similarity, 9) DESC, b.client_id) <= 50
), scored AS (
    SELECT client_id, hidden_product_id, product_id, sum(if(list_contains(theirs, product_id), similarity, 0)) AS score
    FROM masked JOIN products ON NOT list_contains(kept, product_id) LEFT JOIN neighbours USING (client_id)
    GROUP BY ALL
)
SELECT client_id, hidden_product_id, score,
       row_number() OVER (PARTITION BY client_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank,
       rank <= 5 AS is_hit
FROM scored
QUALIFY product_id = hidden_product_id

-- uses: portfolios
SELECT client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity
FROM (
    SELECT a.client_id, b.client_id AS neighbour_id,
           len(list_intersect(a.portfolio, b.portfolio)) / sqrt(len(a.portfolio) * len(b.portfolio)) AS similarity
    FROM portfolios AS a JOIN portfolios AS b ON a.client_id <> b.client_id
)
QUALIFY rank <= 50

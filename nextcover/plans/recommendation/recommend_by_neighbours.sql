-- uses: neighbour_product_scores
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank,
       product_id, score
FROM neighbour_product_scores
QUALIFY rank <= 5

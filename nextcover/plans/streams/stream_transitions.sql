-- uses: product_transitions
SELECT from_product_id, to_product_id, n_pairs, n_pairs / sum(n_pairs) OVER (PARTITION BY from_product_id) AS prob
FROM product_transitions

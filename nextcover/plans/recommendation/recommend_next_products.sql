-- uses: purchases, portfolios, product_transitions
SELECT client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY round(decayed_prob, 6) DESC, to_product_id)::INT AS rank,
       from_product_id AS current_product_id, to_product_id AS product_id, decayed_prob AS prob,
       coalesce(if(is_policy = 'D', product_name, NULL), to_product_id::VARCHAR) AS product_name,
       CASE WHEN to_product_id = from_product_id THEN 'renewal'
            WHEN list_contains(portfolio, to_product_id) THEN if(prob > 0.15, 'held_strong', 'held')
            WHEN prob > 0.20 THEN 'strong' WHEN prob > 0.08 THEN 'moderate' ELSE 'diversify' END AS reason
FROM purchases
JOIN portfolios USING (client_id)
JOIN product_transitions ON from_product_id = purchases.product_id AND decayed_prob > 0
LEFT JOIN product_types ON product_types.product_id = to_product_id
WHERE place = n_total
QUALIFY rank <= 3

-- uses: candidate_rules, portfolios, products
WITH strong AS (
    SELECT antecedent AS needs, unnest(consequent) AS suggests, array_to_string(antecedent, ',') AS antecedent,
           array_to_string(consequent, ',') AS consequent, confidence, lift
    FROM candidate_rules
    WHERE period = 'all' AND is_strong AND 100 * n_baskets >= 3 * n_all
)
SELECT client_id, product_id, if(needs IS NULL, 'generic', 'rule') AS reason, antecedent, consequent, confidence, lift
FROM (SELECT * FROM portfolios, products WHERE NOT list_contains(portfolio, product_id))
LEFT JOIN strong ON suggests = product_id AND list_has_all(portfolio, needs)
QUALIFY row_number() OVER (
    PARTITION BY client_id, product_id ORDER BY round(lift, 9) DESC, confidence DESC, antecedent, consequent) = 1

-- uses: candidate_rules, anchor_holdings
SELECT client_id, offer_id, candidate_id, count(*) AS n_rules,
       sum(10 * confidence * pow(lift, 2) * ln(1 + 1000 * support)) AS score,
       max(confidence * ln(1 + lift)) AS best_score
FROM (
    SELECT *, unnest(consequent) AS candidate_id
    FROM candidate_rules
    WHERE period = 'train' AND avoids_dominant AND 10 * n_baskets >= n_antecedent
)
JOIN anchor_holdings ON list_has_all(held, antecedent)
GROUP BY ALL

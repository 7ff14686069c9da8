-- uses: candidate_rules
SELECT array_to_string(antecedent, ',') AS antecedent, array_to_string(consequent, ',') AS consequent,
       support, confidence, lift, is_strong
FROM candidate_rules
WHERE period = 'all' AND avoids_dominant AND 10 * n_baskets >= n_antecedent

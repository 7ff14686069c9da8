-- uses: purchases
SELECT client_id, count(*) AS n_purchases, count(DISTINCT product_id) AS n_products,
       coalesce(sum(total_premium), 0) AS premium_sum, avg(total_premium) AS premium_mean,
       max(total_premium) AS premium_max, arg_max(total_premium, place) AS premium_last,
       coalesce(sum(sum_insured), 0) AS cover_sum, avg(sum_insured) AS cover_mean,
       max(sum_insured) AS cover_max, arg_max(sum_insured, place) AS cover_last,
       count(*) FILTER (has_claim) AS n_claims, count(*) FILTER (is_replacement) AS n_replacements,
       bool_or(has_debt) AS any_debt, owner_type, gender
FROM purchases LEFT JOIN client_master USING (client_id)
GROUP BY client_id, owner_type, gender

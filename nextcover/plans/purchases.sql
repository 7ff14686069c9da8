-- The purchase log. `place` numbers a client's purchases from 1, and `place_in_day` those of one date.
-- uses: policies, holders
SELECT client_id, offer_id, role_id, product_id, issue_date, total_premium, final_premium, sum_insured,
       broker_id, branch_id, valid_from, valid_to,
       coalesce(has_claim = 'D', false) AS has_claim,
       coalesce(has_debt = 'D', false) AS has_debt,
       coalesce(is_replacement = 'D', false) AS is_replacement,
       row_number() OVER (PARTITION BY client_id ORDER BY issue_date, offer_id) AS place,
       row_number() OVER (PARTITION BY client_id, issue_date ORDER BY offer_id) AS place_in_day,
       count(*) OVER (PARTITION BY client_id) AS n_total
FROM holders JOIN policies USING (offer_id)

-- uses: purchase_pairs
SELECT DISTINCT strategy, client_id, offer_id, candidate_id, is_renewal
FROM purchase_pairs,
     unnest(['next', 'next_if_different', 'next_date', 'same_day_else_next', 'same_day_else_next_date'])
         AS strategies (strategy)
WHERE CASE strategy WHEN 'next' THEN is_next
                    WHEN 'next_if_different' THEN is_next AND NOT is_renewal
                    WHEN 'next_date' THEN is_next_date
                    WHEN 'same_day_else_next' THEN if(has_later_today, is_later_today, is_next)
                    ELSE if(has_later_today, is_later_today, is_next_date) END

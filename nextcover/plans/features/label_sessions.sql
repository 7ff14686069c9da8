-- uses: purchase_pairs
SELECT DISTINCT client_id, offer_id, candidate_id, is_renewal, place_in_day = 1 AS is_anchor
FROM purchase_pairs
WHERE if(has_same_day, is_same_day, is_next_date)

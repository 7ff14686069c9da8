-- uses: purchases
SELECT anchor.client_id, anchor.offer_id AS anchor_offer_id, (near.place - anchor.place)::INT AS step,
       near.offer_id, near.issue_date, near.product_id
FROM purchases AS anchor
JOIN purchases AS near ON near.client_id = anchor.client_id AND abs(near.place - anchor.place) <= 2
WHERE anchor.place_in_day = 1 AND anchor.issue_date >= DATE '2025-07-01' AND anchor.issue_date < DATE '2025-10-01'

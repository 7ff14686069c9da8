-- Each client's first purchase of a date, with the products bought on earlier dates.
-- uses: purchases
SELECT anchor.client_id, anchor.offer_id, list_distinct(list(earlier.product_id)) AS held
FROM purchases AS anchor
LEFT JOIN purchases AS earlier ON earlier.client_id = anchor.client_id AND earlier.issue_date < anchor.issue_date
WHERE anchor.place_in_day = 1
GROUP BY anchor.client_id, anchor.offer_id

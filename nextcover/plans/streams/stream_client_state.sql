-- uses: purchases
SELECT client_id, count(*) AS n_purchases, min(issue_date) AS first_date,
       arg_max(offer_id, place) AS last_offer_id, max(issue_date) AS last_date,
       arg_max(product_id, place) AS last_product_id,
       array_to_string(list_sort(list(DISTINCT product_id)), ',') AS portfolio
FROM purchases
GROUP BY client_id

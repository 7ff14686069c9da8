-- Each buyer's distinct products in ascending order.
-- uses: purchases
SELECT client_id, list_sort(list(DISTINCT product_id)) AS portfolio FROM purchases GROUP BY client_id

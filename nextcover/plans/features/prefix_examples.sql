-- uses: purchases
SELECT this.client_id, this.offer_id, this.product_id AS target_product_id, count(*) AS n_before,
       array_to_string(list_sort(list(DISTINCT earlier.product_id)), ',') AS owned
FROM purchases AS this JOIN purchases AS earlier ON earlier.client_id = this.client_id AND earlier.place < this.place
GROUP BY this.client_id, this.offer_id, this.product_id

-- uses: purchases
SELECT DISTINCT this.client_id, this.product_id, later.product_id AS candidate_id,
       this.product_id = later.product_id AS is_renewal
FROM purchases AS this
JOIN purchases AS later ON later.client_id = this.client_id AND later.issue_date > this.issue_date

-- Every two different purchases of one client, and how the second lies to the first.
-- uses: purchases
SELECT this.client_id, this.offer_id, this.place_in_day, other.product_id AS candidate_id,
       other.product_id = this.product_id AS is_renewal,
       other.place = this.place + 1 AS is_next,
       other.issue_date = this.issue_date AS is_same_day,
       is_same_day AND other.place > this.place AS is_later_today,
       min(other.issue_date) FILTER (other.issue_date > this.issue_date) OVER purchase AS next_date,
       coalesce(other.issue_date = next_date, false) AS is_next_date,
       bool_or(is_same_day) OVER purchase AS has_same_day,
       bool_or(is_later_today) OVER purchase AS has_later_today
FROM purchases AS this JOIN purchases AS other ON other.client_id = this.client_id AND other.place <> this.place
WINDOW purchase AS (PARTITION BY this.client_id, this.offer_id)

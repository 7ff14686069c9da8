-- The products that anyone purchased.
-- uses: purchases
SELECT DISTINCT product_id FROM purchases

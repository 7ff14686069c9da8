-- uses: products, portfolios
WITH flags AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           list_contains(portfolio, a.product_id)::INT AS owns_a, list_contains(portfolio, b.product_id)::INT AS owns_b
    FROM products AS a JOIN products AS b ON a.product_id < b.product_id, portfolios
), pairs AS (
    SELECT product_a, product_b, count(*) FILTER (owns_a = 1 AND owns_b = 1) AS n_both, ln(1 + n_both) AS log_count,
           if(min(owns_a) < max(owns_a) AND min(owns_b) < max(owns_b), corr(owns_a, owns_b), NULL) AS correlation
    FROM flags
    GROUP BY product_a, product_b
)
SELECT *, row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, product_a, product_b)::INT AS rank
FROM pairs

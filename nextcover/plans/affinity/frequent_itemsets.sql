-- uses: basket_subsets
WITH remaining AS (SELECT * FROM basket_subsets WHERE period = 'all' AND avoids_dominant)
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS n_items, n_baskets, n_baskets / n_all AS support
FROM remaining
WHERE 100 * n_baskets >= n_all AND (SELECT count(*) FROM remaining WHERE len(items) = 1) >= 2

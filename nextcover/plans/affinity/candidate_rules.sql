-- Every split of a product set with 1% support into two non-empty sides.
-- uses: basket_subsets
WITH frequent AS (SELECT * FROM basket_subsets WHERE 100 * n_baskets >= n_all)
SELECT joint.period, joint.avoids_dominant, a.items AS antecedent, c.items AS consequent,
       joint.n_baskets, joint.n_all, a.n_baskets AS n_antecedent,
       joint.n_baskets / joint.n_all AS support, joint.n_baskets / a.n_baskets AS confidence,
       joint.n_baskets * joint.n_all / (a.n_baskets * c.n_baskets) AS lift,
       10 * joint.n_baskets >= 3 * a.n_baskets AND 10 * joint.n_baskets * joint.n_all >= 12 * a.n_baskets * c.n_baskets
           AS is_strong
FROM frequent AS a
JOIN frequent AS c ON c.period = a.period AND NOT list_has_any(a.items, c.items)
JOIN frequent AS joint ON joint.period = a.period AND joint.items = list_sort(a.items || c.items)

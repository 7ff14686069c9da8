-- Every product set that some basket contains, for all purchases and for the training period alone.
-- uses: purchases
WITH baskets AS (
    SELECT period, list_sort(list(DISTINCT product_id)) AS basket, count(*) OVER (PARTITION BY period) AS n_all
    FROM purchases, unnest(['all', 'train']) AS periods (period)
    WHERE period = 'all' OR issue_date < DATE '2025-07-01'
    GROUP BY period, client_id
), counted AS (
    SELECT period, n_all, [basket[i + 1] FOR i IN range(len(basket)) IF (mask >> i) & 1 = 1] AS items,
           count(*) AS n_baskets
    FROM (SELECT *, unnest(range(1, 1::BIGINT << len(basket))) AS mask FROM baskets)
    GROUP BY ALL
)
SELECT *, NOT EXISTS (
           SELECT 1 FROM counted AS single
           WHERE single.period = counted.period AND len(single.items) = 1 AND 2 * single.n_baskets > single.n_all
             AND list_contains(counted.items, single.items[1])) AS avoids_dominant
FROM counted

SELECT date_trunc('month', issue_date)::DATE AS month_start, product_id, count(*) AS n_offers,
       count(*) FILTER (policy_id <> 0) AS n_converted,
       coalesce(sum(total_premium) FILTER (policy_id <> 0), 0) AS premium
FROM offers
WHERE issue_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL

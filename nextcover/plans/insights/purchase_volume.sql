-- uses: purchases
SELECT unit, date_trunc(unit, issue_date)::DATE AS period_start, count(*) AS n_purchases,
       count(DISTINCT client_id) AS n_clients
FROM purchases, unnest(['month', 'year']) AS units (unit)
GROUP BY ALL

-- uses: purchases
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, broker_id) AS with_broker,
              count(*) OVER (PARTITION BY client_id, branch_id) AS at_branch
    FROM purchases
)
SELECT client_id, avg(valid_to - valid_from) AS mean_duration, max(valid_to - valid_from)::INT AS max_duration,
       (DATE '2026-01-01' - min(issue_date))::INT AS days_since_first,
       (max(issue_date) - min(issue_date)) / 365 AS years_active,
       first(broker_id ORDER BY with_broker DESC, broker_id) FILTER (broker_id IS NOT NULL) AS usual_broker_id,
       first(branch_id ORDER BY at_branch DESC, branch_id) FILTER (branch_id IS NOT NULL) AS usual_branch_id
FROM counted
GROUP BY client_id

-- uses: policies
SELECT offer_id, policy_id,
       if(has_claim = 'D', 1, 0) AS has_claim,
       if(has_debt = 'D', 1, 0) AS has_debt,
       CASE WHEN is_replacement = 'D' THEN 1 WHEN is_replacement = 'N' THEN 0
            WHEN replaced_policy_no <> 0 THEN 1 ELSE 0 END AS is_replacement,
       CASE WHEN total_premium < 100 THEN 'low' WHEN total_premium < 500 THEN 'medium'
            WHEN total_premium < 2000 THEN 'high' WHEN total_premium >= 2000 THEN 'very_high'
            ELSE 'unknown' END AS premium_band,
       CASE holder_owner_type WHEN 1 THEN 'person' WHEN 2 THEN 'company' ELSE 'unknown' END AS owner_label,
       (DATE '2026-01-01' - issue_date)::INT AS days_old,
       days_old / 365.25 AS years_old,
       (valid_to - valid_from)::INT AS contract_days,
       year(issue_date)::INT AS issue_year, quarter(issue_date)::INT AS issue_quarter,
       month(issue_date)::INT AS issue_month,
       round(sin(2 * pi() * issue_month / 12), 6) AS month_sin, round(cos(2 * pi() * issue_month / 12), 6) AS month_cos
FROM policies

-- Every known premium and cover, and whether it was issued after the training period.
UNPIVOT (
    SELECT issue_date >= DATE '2025-07-01' AS is_after, total_premium, final_premium, sum_insured
    FROM offers
    WHERE issue_date IS NOT NULL
) ON total_premium, final_premium, sum_insured INTO NAME column_name VALUE value

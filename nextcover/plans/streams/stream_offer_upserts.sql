-- uses: load_offer_csv
SELECT *
FROM (
    SELECT offer_id, policy_id, product_id, issue_date, valid_to, total_premium, sum_insured, line_id AS source_line_id
    FROM load_offer_csv
    WHERE problem IS NULL
    UNION ALL
    SELECT offer_id, policy_id, product_id, issue_date, valid_to, total_premium, sum_insured, NULL FROM offers
)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY source_line_id DESC NULLS LAST) = 1

-- uses: purchases, reconcile_client_attributes, impute_client_attributes
SELECT client_id, offer_id, product_id, issue_date, total_premium, sum_insured, role_id, has_claim, has_debt,
       (DATE '2026-01-01' - issue_date)::INT AS days_old, is_foreign, owner_type, gender, municipality,
       imputed.age, age_bucket, imputed.marital_status, driving_years
FROM purchases
JOIN reconcile_client_attributes USING (client_id)
JOIN impute_client_attributes AS imputed USING (client_id)

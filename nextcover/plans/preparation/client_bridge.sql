-- uses: reconcile_client_attributes, impute_client_attributes
SELECT client_id, offer_id, role_id, is_foreign, owner_type, gender, municipality,
       imputed.age, age_bucket, imputed.marital_status, driving_years
FROM (SELECT DISTINCT client_id, offer_id, role_id FROM offer_parties)
JOIN reconcile_client_attributes USING (client_id)
JOIN impute_client_attributes AS imputed USING (client_id)

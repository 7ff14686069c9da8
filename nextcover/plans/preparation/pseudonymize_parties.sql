SELECT DISTINCT offer_id, party_no, sha256(national_id)[:12] AS client_key, product_id, issue_date, final_premium
FROM offer_parties JOIN offers USING (offer_id)
WHERE national_id IS NOT NULL AND product_id <> 0 AND final_premium > 0

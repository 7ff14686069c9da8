-- uses: first_party_details
WITH dated AS (
    SELECT client_id, town, municipality, phone, mail, marital_status, licence_date,
           row_number() OVER (ORDER BY issue_date NULLS FIRST, offer_id, party_no) AS recency
    FROM offer_parties LEFT JOIN offers USING (offer_id)
    WHERE client_id IS NOT NULL
), records AS (
    SELECT client_id, 'first' AS pick, town, municipality, phone, mail, marital_status, licence_date
    FROM first_party_details
    UNION ALL
    SELECT client_id, 'last', arg_max(COLUMNS(* EXCLUDE (client_id, recency)), recency) FROM dated GROUP BY client_id
)
SELECT *, phone IS NOT NULL AS has_phone, mail IS NOT NULL AS has_mail, licence_date IS NOT NULL AS has_licence
FROM records

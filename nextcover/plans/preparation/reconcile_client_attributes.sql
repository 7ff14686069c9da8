-- uses: first_party_details
WITH sources AS (
    SELECT client_id, master, party,
           coalesce(replace(party.passport_no, ' ', '') <> '', false) AS is_foreign,
           coalesce(master.owner_type, CASE WHEN party.owner_type IN ('1', '2') THEN party.owner_type::INT END)
               AS owner,
           CASE WHEN owner = 1 AND NOT is_foreign AND regexp_full_match(master.national_id, '[0-9]{13}')
                THEN master.national_id END AS id,
           coalesce((id[10:12]::INT < 500)::INT, master.gender, party.gender) AS gender_code,
           coalesce(master.marital_status, party.marital_status) AS marital_code
    FROM client_master AS master JOIN first_party_details AS party USING (client_id)
)
SELECT client_id, is_foreign,
       if(owner = 2, 0, owner) AS owner_type,
       (2026 - coalesce(id[5:7]::INT + if(id[5:7]::INT < 800, 2000, 1000),
                        year(master.birth_date), year(party.birth_date)))::INT AS age,
       id[8:9] AS birth_region,
       if(gender_code = 2, 0, gender_code) AS gender,
       if(marital_code = 2, 0, marital_code) AS marital_status,
       coalesce(party.licence_date, master.licence_date) AS licence_date,
       coalesce(party.activity_code, master.activity_code) AS activity_code,
       party.municipality, party.canton
FROM sources

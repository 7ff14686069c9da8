-- uses: load_client_payloads
WITH versions AS (
    SELECT client_id, family_name, gender, marital_status, activity_code, licence_date, 0 AS version FROM client_master
    UNION ALL
    SELECT client_id, family_name, gender, marital_status, activity_code, licence_date,
           row_number() OVER (ORDER BY received_at, payload_id, record_no)
    FROM load_client_payloads JOIN (SELECT DISTINCT payload_id, received_at FROM client_payloads) USING (payload_id)
    WHERE client_id IS NOT NULL
)
SELECT client_id,
       arg_max(family_name, version) AS family_name,
       arg_max(gender, version) AS gender,
       arg_max(marital_status, version) AS marital_status,
       arg_max(activity_code, version) AS activity_code,
       arg_max(licence_date, version) AS licence_date,
       count(*) FILTER (version > 0) AS n_records,
       CASE WHEN min(version) > 0 THEN 'inserted' WHEN max(version) > 0 THEN 'updated' ELSE 'unchanged' END AS status
FROM versions
GROUP BY client_id

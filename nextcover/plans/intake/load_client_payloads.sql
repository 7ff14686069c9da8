WITH bodies AS (
    SELECT payload_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS body
    FROM (SELECT DISTINCT payload_id, body FROM client_payloads)
), records AS (
    SELECT payload_id, unnest(elements) AS record, generate_subscripts(elements, 1)::INT AS record_no
    FROM (SELECT payload_id, json_extract(body, '$[*]') AS elements FROM bodies)
    UNION ALL
    SELECT payload_id, NULL, 0 FROM bodies WHERE body IS NULL
)
SELECT payload_id, record_no, record_no = 0 AS is_corrupt,
       (record ->> 'client_id')::BIGINT AS client_id,
       record ->> 'family_name' AS family_name,
       (record ->> 'gender')::INT AS gender,
       (record ->> 'marital_status')::INT AS marital_status,
       (record ->> 'activity_code')::INT AS activity_code,
       try_cast(regexp_extract(record ->> 'licence_date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS licence_date
FROM records

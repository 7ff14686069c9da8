-- uses: offer_fields
WITH typed AS (
    SELECT *, CASE WHEN is_whole THEN try_cast(split_part(text, '.', 1) AS BIGINT) END AS whole,
              CASE WHEN is_number THEN text::DOUBLE END AS number
    FROM offer_fields
), problems AS (
    SELECT line_id,
           CASE WHEN NOT bool_and(is_complete) THEN 'field_count'
                ELSE arg_min(column_name, position) FILTER (
                    (column_name = 'offer_id' AND text IS NULL)
                    OR (text IS NOT NULL AND CASE kind WHEN 'integer' THEN whole IS NULL
                                                       WHEN 'number' THEN number IS NULL
                                                       WHEN 'date' THEN day IS NULL AND NOT is_placeholder END))
           END AS problem
    FROM typed
    GROUP BY line_id
)
SELECT problems.line_id, problem,
       max(whole) FILTER (position = 1) AS offer_id,
       max(whole) FILTER (position = 2) AS policy_id,
       max(whole) FILTER (position = 3) AS product_id,
       max(day) FILTER (position = 4) AS issue_date,
       max(day) FILTER (position = 5) AS valid_to,
       max(number) FILTER (position = 6) AS total_premium,
       max(number) FILTER (position = 7) AS sum_insured,
       max(whole) FILTER (position = 8) AS instalments,
       max(text) FILTER (position = 9) AS holder_national_id,
       max(text) FILTER (position = 10) AS note
FROM problems LEFT JOIN typed ON typed.line_id = problems.line_id AND problem IS NULL
GROUP BY problems.line_id, problem

-- The ten fields of each offer line that is not a header, as text, with what that text could be read as.
WITH layout (position, column_name, kind) AS (
    VALUES (1, 'offer_id', 'integer'), (2, 'policy_id', 'integer'), (3, 'product_id', 'integer'),
           (4, 'issue_date', 'date'), (5, 'valid_to', 'date'), (6, 'total_premium', 'number'),
           (7, 'sum_insured', 'number'), (8, 'instalments', 'integer'), (9, 'holder_national_id', 'text'),
           (10, 'note', 'text')
), split AS (
    SELECT line_id,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM (SELECT DISTINCT line_id, line FROM offer_lines)
), cells AS (
    SELECT line_id, len(fields) = 10 AS is_complete, layout.*,
           CASE WHEN fields[position] NOT IN ('', 'NULL', 'None', 'nan', 'NaN') THEN fields[position] END AS text
    FROM split, layout
    WHERE fields[1] <> 'offer_id'
)
SELECT *,
       regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number,
       regexp_full_match(text, '-?[0-9]+(\.0+)?') AS is_whole,
       regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AS has_date_shape,
       has_date_shape AND text[:4] NOT BETWEEN '1678' AND '2261' AS is_placeholder,
       CASE WHEN has_date_shape AND NOT is_placeholder THEN try_cast(text AS TIMESTAMP)::DATE END AS day
FROM cells

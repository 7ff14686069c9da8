-- uses: offer_fields
SELECT column_name, declared_type,
       count(text) FILTER (is_complete) AS n_values,
       count(text) FILTER (is_complete AND NOT CASE declared_type WHEN 'integer' THEN is_whole
                                                                  WHEN 'float' THEN is_number
                                                                  WHEN 'datetime' THEN is_placeholder OR day IS NOT NULL
                                                                  ELSE true END) AS n_bad,
       n_bad = 0 AS passed,
       CASE WHEN column_name = 'holder_national_id' THEN 'string'
            WHEN bool_and(is_number AND text NOT LIKE '%.%') FILTER (is_complete) THEN 'integer'
            WHEN bool_and(is_number) FILTER (is_complete) THEN 'float'
            ELSE 'string' END AS inferred_type
FROM offer_fields LEFT JOIN (SELECT * FROM column_specs WHERE table_name = 'offer_lines') USING (column_name)
GROUP BY column_name, declared_type

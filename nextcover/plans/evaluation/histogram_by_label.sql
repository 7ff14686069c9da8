-- uses: feature_values
WITH known AS (SELECT * FROM feature_values WHERE contains(feature, 'score') AND value IS NOT NULL),
ranges AS (
    SELECT feature, label, count(*) AS n_all, if(min(value) = max(value), 0.5, 0) AS pad,
           min(value) - pad AS lo, max(value) + pad AS hi
    FROM known
    GROUP BY feature, label
), counted AS (
    SELECT feature, label, least(floor(round(50 * (value - lo) / (hi - lo), 9)), 49)::INT AS bin, count(*) AS n
    FROM known JOIN ranges USING (feature, label)
    GROUP BY ALL
)
SELECT feature, label, bin, lo AS range_start, (hi - lo) / 50 AS width, coalesce(n, 0) AS n_values,
       n_values / (width * n_all) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counted USING (feature, label, bin)

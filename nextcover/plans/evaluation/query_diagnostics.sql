-- uses: scores
SELECT query_id, fold, count(*) AS n_candidates, count(*) FILTER (label = 1) AS n_positives,
       CASE count(*) FILTER (times_held > 0) WHEN count(*) THEN 'all' WHEN 0 THEN 'none' ELSE 'some' END AS owned,
       stddev_samp(score_a) AS score_stddev, coalesce(score_stddev < 0.00001, false) AS is_flat
FROM scores
GROUP BY query_id, fold

-- uses: feature_values
SELECT label, feature, count(value) AS n_values, avg(value) AS mean, var_samp(value) AS variance,
       stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value, avg((value <> 0)::INT) AS nonzero_share
FROM feature_values
GROUP BY label, feature

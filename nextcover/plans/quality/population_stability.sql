-- uses: dated_amounts
WITH sides AS (
    SELECT column_name, list(value ORDER BY value) FILTER (NOT is_after) AS sorted,
           count(*) FILTER (NOT is_after) AS all_expected, count(*) FILTER (is_after) AS all_actual
    FROM dated_amounts
    GROUP BY column_name
    HAVING all_expected > 0 AND all_actual > 0
), edges AS (
    SELECT column_name, all_expected, all_actual,
           [sorted[tenths // 10 + 1] + (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1]) * (tenths % 10 / 10)
            FOR tenths IN [step * (all_expected - 1) FOR step IN range(11)]] AS edges
    FROM sides
), bins AS (
    SELECT column_name, bin::INT AS bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge, all_expected,
           all_actual
    FROM edges, range(1, 11) AS numbers (bin)
), counted AS (
    SELECT bins.*, count(*) FILTER (NOT is_after) AS n_expected, count(*) FILTER (is_after) AS n_actual
    FROM bins LEFT JOIN dated_amounts AS amounts
      ON amounts.column_name = bins.column_name
     AND value >= lower_edge AND (value < upper_edge OR (bin = 10 AND value = upper_edge))
    GROUP BY ALL
), shared AS (
    SELECT *, coalesce(nullif(n_expected, 0) / all_expected, 0.0001) AS expected,
              coalesce(nullif(n_actual, 0) / all_actual, 0.0001) AS actual
    FROM counted
)
SELECT column_name, bin, lower_edge, upper_edge, n_expected, n_actual,
       sum((actual - expected) * ln(actual / expected)) OVER (PARTITION BY column_name) AS psi
FROM shared

-- uses: scores
WITH holdout AS (SELECT * FROM scores WHERE fold = (SELECT max(fold) FROM scores)),
scored AS (
    SELECT scorer, query_id, candidate_id, label,
           CASE scorer WHEN 'model' THEN score_a
                       WHEN 'transition' THEN transition_score
                       WHEN 'always_renew' THEN (candidate_id = current_product_id)::INT
                       ELSE (SELECT count(DISTINCT query_id) FROM scores
                             WHERE fold < holdout.fold AND current_product_id = holdout.candidate_id) END AS score
    FROM holdout, unnest(['model', 'transition', 'always_renew', 'popularity']) AS scorers (scorer)
), hits AS (
    SELECT scorer, [if(best <= k, 1, 0)::DOUBLE FOR k IN [1, 3, 5]] AS hit
    FROM (
        SELECT scorer, min(rank) FILTER (label = 1) AS best
        FROM (
            SELECT *, row_number() OVER (PARTITION BY scorer, query_id ORDER BY score DESC NULLS LAST, candidate_id)
                AS rank
            FROM scored
        )
        GROUP BY scorer, query_id
    )
    UNION ALL
    SELECT 'random', [1 - list_product([greatest(negatives - i, 0) / (n - i) FOR i IN range(least(k, n))])
        FOR k IN [1, 3, 5]]
    FROM (SELECT count(*) AS n, count(*) FILTER (label = 0) AS negatives FROM holdout GROUP BY query_id)
), rates AS (
    SELECT scorer, count(*) AS n_queries, avg(hit[1]) AS hr1, avg(hit[2]) AS hr3, avg(hit[3]) AS hr5
    FROM hits
    GROUP BY scorer
)
SELECT rates.*, rates.hr3 / nullif(baseline.hr3, 0) AS lift, (rates.hr3 - baseline.hr3) * rates.n_queries AS extra_hits
FROM rates, rates AS baseline
WHERE baseline.scorer = 'popularity'

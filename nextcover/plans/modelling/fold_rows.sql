-- The labelled candidate rows of the default fold (numbered 0 here) and of every temporal fold.
-- uses: purchases, temporal_folds
WITH folds AS (
    SELECT 0 AS fold, DATE '2025-07-01' AS cutoff, DATE '2025-10-01' AS val_end
    UNION ALL
    SELECT fold, cutoff, val_end FROM temporal_folds WHERE fold IS NOT NULL
), kept AS (
    SELECT fold, cutoff, client_id, offer_id, product_id, issue_date, place, place_in_day,
           if(issue_date < cutoff, 'train', 'val') AS split
    FROM folds JOIN purchases ON issue_date < val_end
    QUALIFY count(*) OVER (PARTITION BY fold, client_id) >= 2
), train AS (
    SELECT * FROM kept WHERE split = 'train'
), queries AS (
    SELECT fold, client_id, split, min(offer_id) AS offer_id, min(place) AS place,
           arg_min(product_id, place) AS current_id,
           coalesce(list(product_id) FILTER (place_in_day > 1),
                    lead(list(product_id)) OVER (PARTITION BY fold, client_id, split ORDER BY issue_date)) AS positives
    FROM kept
    GROUP BY fold, client_id, split, issue_date
), popular AS (
    SELECT fold, product_id AS candidate_id,
           coalesce(count(*) FILTER (split = 'train')
                    / nullif(sum(count(*) FILTER (split = 'train')) OVER (PARTITION BY fold), 0), 0) AS popularity
    FROM kept
    GROUP BY fold, product_id
), moves AS (
    SELECT a.fold, a.product_id AS current_id, b.product_id AS candidate_id,
           sum(pow(2, -(b.cutoff - b.issue_date) / 365)) AS weight,
           weight / sum(weight) OVER (PARTITION BY a.fold, a.product_id) AS prob
    FROM train AS a JOIN train AS b ON b.fold = a.fold AND b.client_id = a.client_id AND b.place = a.place + 1
    GROUP BY a.fold, a.product_id, b.product_id
)
SELECT fold, client_id, offer_id, candidate_id, split, list_contains(positives, candidate_id)::INT AS label,
       candidate_id = current_id AS same_as_current, place - 1 AS n_before,
       (SELECT count(*) FROM train
        WHERE fold = queries.fold AND client_id = queries.client_id AND place < queries.place
          AND product_id = popular.candidate_id) AS n_candidate_before,
       popularity, coalesce(prob, 0) AS transition_prob
FROM queries JOIN popular USING (fold) LEFT JOIN moves USING (fold, current_id, candidate_id)
WHERE positives IS NOT NULL

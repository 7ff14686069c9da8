-- Every score and history feature of every candidate, one per row.
-- uses: scores
SELECT label, feature, value
FROM (SELECT label, COLUMNS('^(score_.|transition_score|n_policies|times_held|days_since_held)$')::DOUBLE FROM scores)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))

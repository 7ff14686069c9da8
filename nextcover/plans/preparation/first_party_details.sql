-- Each client's first known value of every detail on their party rows.
SELECT client_id, arg_min(COLUMNS(* EXCLUDE (client_id, offer_id, party_no)), [offer_id, party_no])
FROM offer_parties
WHERE client_id IS NOT NULL
GROUP BY client_id

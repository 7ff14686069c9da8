-- Each policyholder of each offer, with their lowest such role.
SELECT client_id, offer_id, min(role_id) AS role_id
FROM offer_parties JOIN party_roles USING (role_id)
WHERE client_id IS NOT NULL AND contains(description, 'Policyholder')
GROUP BY ALL

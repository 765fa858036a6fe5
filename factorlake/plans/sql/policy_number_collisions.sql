SELECT policy_number, count(DISTINCT policy_id) AS policy_ids, count(DISTINCT insurer) AS insurers, count(*) AS rows
FROM policy_commissions WHERE policy_number IS NOT NULL
GROUP BY policy_number HAVING count(DISTINCT policy_id) > 1

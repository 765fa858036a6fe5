SELECT 'policy_commissions' AS table_name, reason AS quarantine_reason, count(*) AS rows,
       count(DISTINCT (policy_id, commission_due_date)) AS keys
FROM (SELECT p.policy_id, p.commission_due_date,
             CASE WHEN p.policy_id IS NULL OR p.commission_due_date IS NULL THEN 'null_key' ELSE 'conflicting_rows' END AS reason
      FROM policy_commissions p
      WHERE p.policy_id IS NULL OR p.commission_due_date IS NULL
         OR (p.policy_id, p.commission_due_date) IN (
             SELECT policy_id, commission_due_date FROM (SELECT DISTINCT * FROM policy_commissions)
             GROUP BY policy_id, commission_due_date HAVING count(*) > 1))
GROUP BY reason
UNION ALL
SELECT 'bank_transactions', reason, count(*), count(DISTINCT txn_id)
FROM (SELECT b.txn_id, CASE WHEN b.txn_id IS NULL THEN 'null_key' ELSE 'conflicting_rows' END AS reason
      FROM bank_transactions b
      WHERE b.txn_id IS NULL
         OR b.txn_id IN (SELECT txn_id FROM (SELECT DISTINCT * FROM bank_transactions) GROUP BY txn_id HAVING count(*) > 1))
GROUP BY reason

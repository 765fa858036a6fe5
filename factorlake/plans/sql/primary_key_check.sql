SELECT 'bank_transactions' AS table_name, coalesce(txn_id, 'NULL') AS key_text, count(*) AS rows,
       CASE WHEN txn_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM bank_transactions GROUP BY txn_id HAVING txn_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'policy_commissions', coalesce(policy_id, 'NULL') || '|' || coalesce(strftime(commission_due_date, '%Y-%m-%d'), 'NULL'),
       count(*), CASE WHEN policy_id IS NULL OR commission_due_date IS NULL THEN 'null' ELSE 'repeated' END
FROM policy_commissions GROUP BY policy_id, commission_due_date
HAVING policy_id IS NULL OR commission_due_date IS NULL OR count(*) > 1
UNION ALL
SELECT 'facilities', coalesce(facility_id, 'NULL'), count(*), CASE WHEN facility_id IS NULL THEN 'null' ELSE 'repeated' END
FROM facilities GROUP BY facility_id HAVING facility_id IS NULL OR count(*) > 1

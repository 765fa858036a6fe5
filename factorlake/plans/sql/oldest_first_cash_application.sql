, owed AS (
    SELECT policy_id, commission_due_date, upper(trim(policy_number)) AS pool, currency, commission_amount AS amount,
           sum(commission_amount) OVER (PARTITION BY upper(trim(policy_number)), currency ORDER BY commission_due_date, policy_id) AS until
    FROM doc_pc
    WHERE commission_amount > 0 AND commission_due_date <= DATE '${as_of}'
      AND NOT EXISTS (SELECT 1 FROM m1 WHERE m1.policy_id = doc_pc.policy_id AND m1.commission_due_date = doc_pc.commission_due_date)
), paid AS (
    SELECT txn_id, policy_number AS pool, currency, amount,
           sum(amount) OVER (PARTITION BY policy_number, currency ORDER BY txn_date, txn_id) AS until
    FROM doc_bank
    WHERE amount > 0 AND txn_date <= DATE '${as_of}' AND txn_id NOT IN (SELECT txn_id FROM m1)
)
SELECT policy_id, commission_due_date, txn_id,
       CAST(least(o.until, p.until) - greatest(o.until - o.amount, p.until - p.amount) AS DECIMAL(18,2)) AS applied_amount,
       CAST(o.until - least(o.until, p.until) AS DECIMAL(18,2)) AS receivable_open,
       CAST(p.until - least(o.until, p.until) AS DECIMAL(18,2)) AS deposit_left
FROM owed o JOIN paid p ON o.pool = p.pool AND o.currency = p.currency
 AND o.until - o.amount < p.until AND p.until - p.amount < o.until

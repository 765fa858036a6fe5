SELECT d.txn_id,
       CAST(row_number() OVER (PARTITION BY d.txn_id
           ORDER BY abs(c.expected_amount - d.amount), abs(d.txn_date - c.commission_due_date), c.commission_due_date, c.policy_id) AS INTEGER) AS suggestion,
       c.policy_id, c.commission_due_date, c.expected_amount, d.amount AS received_amount
FROM unmatched_dep d
JOIN doc_pc r ON lower(r.insurer) = lower(d.insurer) AND r.currency = d.currency
JOIN doc_core c ON c.policy_id = r.policy_id AND c.commission_due_date = r.commission_due_date
WHERE c.match_status = 'unmatched' AND c.expected_amount > 0
  AND abs(c.expected_amount - d.amount) <= 0.02 * c.expected_amount
  AND d.txn_date - c.commission_due_date BETWEEN -5 AND 90
QUALIFY suggestion <= 3

, cash AS (
    SELECT policy_number AS pn, lower(insurer) AS ins, sum(amount) AS cash
    FROM doc_bank WHERE amount > 0 AND txn_date <= DATE '${as_of}' GROUP BY ALL
),
received AS (
    SELECT k.policy_id, k.policy_number, sum(c.cash) AS received
    FROM (SELECT DISTINCT policy_id, policy_number, upper(trim(policy_number)) AS pn, lower(insurer) AS ins FROM doc_pc) k
    JOIN cash c ON k.pn = c.pn AND k.ins = c.ins
    GROUP BY ALL
),
due AS (
    SELECT policy_id, policy_number,
           count(CASE WHEN commission_due_date <= DATE '${as_of}' THEN 1 END) AS instalments_due,
           coalesce(sum(CASE WHEN commission_due_date <= DATE '${as_of}' THEN commission_amount END), 0) AS expected
    FROM doc_pc GROUP BY ALL
)
SELECT d.policy_id, d.policy_number, d.instalments_due, CAST(d.expected AS DECIMAL(18,2)) AS expected_total,
       CAST(coalesce(r.received, 0) AS DECIMAL(18,2)) AS received_total,
       CAST(d.expected - coalesce(r.received, 0) AS DECIMAL(18,2)) AS balance
FROM due d LEFT JOIN received r
  ON d.policy_id = r.policy_id AND d.policy_number IS NOT DISTINCT FROM r.policy_number

SELECT insurer_key, due_month, receivables, CAST(expected AS DECIMAL(18,2)) AS expected_total,
       CAST(received AS DECIMAL(18,2)) AS received_total,
       CASE WHEN expected IS NULL OR expected = 0 THEN NULL ELSE CAST(received AS DOUBLE) / CAST(expected AS DOUBLE) END AS collection_rate
FROM (
    SELECT lower(r.insurer) AS insurer_key, CAST(date_trunc('month', c.commission_due_date) AS DATE) AS due_month,
           count(*) AS receivables, sum(c.expected_amount) AS expected,
           coalesce(sum(CASE WHEN c.match_status <> 'unmatched' THEN c.received_amount END), 0) AS received
    FROM doc_core c JOIN doc_pc r USING (policy_id, commission_due_date)
    WHERE c.commission_due_date <= DATE '${as_of}'
    GROUP BY ALL)

SELECT r.facility_id, lower(r.insurer) AS insurer_key,
       CASE WHEN c.dpd <= 30 THEN '0-30' WHEN c.dpd <= 60 THEN '31-60' WHEN c.dpd <= 90 THEN '61-90'
            WHEN c.dpd <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS receivables, CAST(coalesce(sum(c.expected_amount), 0) AS DECIMAL(18,2)) AS amount
FROM doc_core c JOIN doc_pc r USING (policy_id, commission_due_date)
WHERE c.match_status = 'unmatched' AND c.commission_due_date <= DATE '${as_of}'
GROUP BY ALL

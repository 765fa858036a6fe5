SELECT b.facility_id,
       CAST(coalesce(w.gross, 0) AS DECIMAL(18,2)) AS gross,
       CAST(coalesce(w.collected, 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(w.not_written, 0) AS DECIMAL(18,2)) AS not_written,
       CAST(coalesce(w.gross, 0) - coalesce(w.collected, 0) - coalesce(w.not_written, 0) - b.total_eligible AS DECIMAL(18,2)) AS past_cutoff,
       b.total_eligible AS eligible,
       CAST(b.total_eligible - b.total_after_conc AS DECIMAL(18,2)) AS over_limit,
       b.total_after_conc, b.borrowing_base, b.headroom
FROM capped_base b
LEFT JOIN (
    SELECT r.facility_id, sum(c.expected_amount) AS gross,
           sum(c.expected_amount) FILTER (WHERE c.match_status <> 'unmatched') AS collected,
           sum(c.expected_amount) FILTER (WHERE c.match_status = 'unmatched' AND r.written_date > DATE '${as_of}') AS not_written
    FROM doc_core c JOIN doc_pc r USING (policy_id, commission_due_date)
    GROUP BY r.facility_id) w ON w.facility_id = b.facility_id

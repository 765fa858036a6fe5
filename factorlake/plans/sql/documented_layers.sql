-- Documented staging, candidates and one-to-one matching, shared by the documented reports.
-- Matching is stated as rounds: every pair that comes first in match order for both
-- its receivable and its deposit is accepted, both ends leave, and the rounds repeat;
-- this accepts exactly the pairs of the sequential greedy rule.
bank_distinct AS (SELECT DISTINCT * FROM bank_transactions),
bank_ok AS (
    SELECT txn_id FROM bank_distinct WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) = 1
),
doc_bank AS (
    SELECT txn_id, txn_date, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount,
           nullif(upper(trim(currency)), '') AS currency, description,
           nullif(regexp_extract(norm, '(?i)^DEP (.*?) COMM', 1), '') AS insurer,
           nullif(upper(regexp_extract(norm, '(?i)^.*(POL[0-9]+)', 1)), '') AS policy_number,
           account_id
    FROM (SELECT b.*, trim(regexp_replace(b.description, '[ \t\n\r\f\x0B]+', ' ', 'g')) AS norm
          FROM bank_distinct b JOIN bank_ok USING (txn_id))
),
pc_distinct AS (SELECT DISTINCT * FROM policy_commissions),
pc_ok AS (
    SELECT policy_id, commission_due_date FROM pc_distinct
    WHERE policy_id IS NOT NULL AND commission_due_date IS NOT NULL
    GROUP BY policy_id, commission_due_date HAVING count(*) = 1
),
doc_pc AS (
    SELECT p.policy_id, p.facility_id, trim(regexp_replace(p.insurer, '[ \t\n\r\f\x0B]+', ' ', 'g')) AS insurer,
           p.insured_name, p.policy_number, p.commission_due_date,
           CAST(round(p.commission_amount, 2) AS DECIMAL(18,2)) AS commission_amount, p.written_date,
           nullif(lower(trim(p.status)), '') AS status, nullif(upper(trim(p.currency)), '') AS currency,
           p.expected_bank_memo
    FROM pc_distinct p JOIN pc_ok USING (policy_id, commission_due_date)
),
doc_fac AS (
    SELECT facility_id, counterparty_name,
           CAST(round(max_advance_rate, 4) AS DECIMAL(5,4)) AS max_advance_rate,
           CAST(round(reserve_rate, 4) AS DECIMAL(5,4)) AS reserve_rate,
           CAST(round(concentration_limit_pct, 2) AS DECIMAL(5,2)) AS concentration_limit_pct,
           CAST(delinquency_cutoff_days AS INTEGER) AS delinquency_cutoff_days,
           CAST(round(current_outstanding, 2) AS DECIMAL(18,2)) AS current_outstanding, currency
    FROM facilities
),
graded AS (
    SELECT r.policy_id, r.commission_due_date, d.txn_id, r.commission_amount AS expected_amount,
           d.txn_date AS received_date, d.amount AS received_amount,
           CAST(d.txn_date - r.commission_due_date AS INTEGER) AS day_diff,
           CAST(CASE WHEN r.insurer IS NOT NULL AND d.insurer IS NOT NULL AND lower(r.insurer) = lower(d.insurer)
                     THEN 1.00 ELSE 0.80 END AS DECIMAL(5,2)) AS confidence
    FROM doc_pc r
    JOIN doc_bank d
      ON upper(trim(r.policy_number)) = d.policy_number AND r.currency = d.currency
     AND d.txn_date - r.commission_due_date BETWEEN -5 AND 90
    WHERE r.commission_amount IS NOT NULL AND d.amount > 0 AND d.txn_date <= DATE '${as_of}'
),
in_band AS (
    SELECT * FROM graded
    WHERE expected_amount > 0 AND abs(expected_amount - received_amount) <= expected_amount * 0.02
),
first_rounds AS (
    SELECT policy_id, commission_due_date, txn_id, confidence,
           abs(expected_amount - received_amount) AS amount_gap, abs(day_diff) AS day_gap, false AS accepted
    FROM in_band
    UNION ALL
    (WITH open AS (SELECT * FROM first_rounds WHERE NOT accepted),
          ranked AS (
              SELECT *, row_number() OVER (PARTITION BY policy_id, commission_due_date
                                           ORDER BY confidence DESC, amount_gap, day_gap, commission_due_date, policy_id, txn_id) AS rr,
                        row_number() OVER (PARTITION BY txn_id
                                           ORDER BY confidence DESC, amount_gap, day_gap, commission_due_date, policy_id, txn_id) AS rd
              FROM open),
          won AS (SELECT * FROM ranked WHERE rr = 1 AND rd = 1)
     SELECT policy_id, commission_due_date, txn_id, confidence, amount_gap, day_gap, true FROM won
     UNION ALL
     SELECT o.policy_id, o.commission_due_date, o.txn_id, o.confidence, o.amount_gap, o.day_gap, false FROM open o
     WHERE NOT EXISTS (SELECT 1 FROM won w WHERE w.txn_id = o.txn_id
                          OR (w.policy_id = o.policy_id AND w.commission_due_date = o.commission_due_date)))
),
m1 AS (
    SELECT g.* FROM graded g
    JOIN (SELECT policy_id, commission_due_date, txn_id FROM first_rounds WHERE accepted) a
      USING (policy_id, commission_due_date, txn_id)
),
leftover AS (
    SELECT g.* FROM graded g
    WHERE NOT EXISTS (SELECT 1 FROM m1 WHERE m1.txn_id = g.txn_id)
      AND NOT EXISTS (SELECT 1 FROM m1 WHERE m1.policy_id = g.policy_id AND m1.commission_due_date = g.commission_due_date)
),
second_rounds AS (
    SELECT policy_id, commission_due_date, txn_id, confidence,
           abs(expected_amount - received_amount) AS amount_gap, abs(day_diff) AS day_gap, false AS accepted
    FROM leftover
    UNION ALL
    (WITH open AS (SELECT * FROM second_rounds WHERE NOT accepted),
          ranked AS (
              SELECT *, row_number() OVER (PARTITION BY policy_id, commission_due_date
                                           ORDER BY confidence DESC, amount_gap, day_gap, commission_due_date, policy_id, txn_id) AS rr,
                        row_number() OVER (PARTITION BY txn_id
                                           ORDER BY confidence DESC, amount_gap, day_gap, commission_due_date, policy_id, txn_id) AS rd
              FROM open),
          won AS (SELECT * FROM ranked WHERE rr = 1 AND rd = 1)
     SELECT policy_id, commission_due_date, txn_id, confidence, amount_gap, day_gap, true FROM won
     UNION ALL
     SELECT o.policy_id, o.commission_due_date, o.txn_id, o.confidence, o.amount_gap, o.day_gap, false FROM open o
     WHERE NOT EXISTS (SELECT 1 FROM won w WHERE w.txn_id = o.txn_id
                          OR (w.policy_id = o.policy_id AND w.commission_due_date = o.commission_due_date)))
),
m2 AS (
    SELECT g.*, CASE WHEN g.received_amount < g.expected_amount * 0.98 THEN 'Short Pay' ELSE 'Over Pay' END AS pay_type
    FROM leftover g
    JOIN (SELECT policy_id, commission_due_date, txn_id FROM second_rounds WHERE accepted) a
      USING (policy_id, commission_due_date, txn_id)
),
pairs AS (
    SELECT policy_id, commission_due_date, txn_id, received_date, received_amount, confidence, 'matched' AS match_status FROM m1
    UNION ALL
    SELECT policy_id, commission_due_date, txn_id, received_date, received_amount, confidence,
           CASE WHEN pay_type = 'Short Pay' THEN 'short_pay' ELSE 'over_pay' END FROM m2
),
doc_core AS (
    SELECT r.policy_id, r.commission_due_date, p.txn_id, r.commission_amount AS expected_amount,
           p.received_date, p.received_amount,
           CAST(coalesce(r.commission_amount, 0) - coalesce(p.received_amount, 0) AS DECIMAL(18,2)) AS shortfall,
           CAST(greatest(0, coalesce(p.received_date, DATE '${as_of}') - r.commission_due_date) AS INTEGER) AS dpd,
           CAST(coalesce(p.confidence, 0.00) AS DECIMAL(5,2)) AS match_confidence,
           coalesce(p.match_status, 'unmatched') AS match_status
    FROM doc_pc r LEFT JOIN pairs p USING (policy_id, commission_due_date)
),
unmatched_dep AS (
    SELECT * FROM doc_bank
    WHERE amount > 0 AND (txn_date IS NULL OR txn_date <= DATE '${as_of}')
      AND txn_id NOT IN (SELECT txn_id FROM pairs)
),
uncollected AS (
    SELECT r.facility_id, lower(r.insurer) AS insurer_key, c.policy_id, c.commission_due_date,
           r.commission_amount, c.dpd
    FROM doc_core c
    JOIN doc_pc r USING (policy_id, commission_due_date)
    JOIN doc_fac f ON r.facility_id = f.facility_id
    WHERE c.match_status = 'unmatched' AND f.delinquency_cutoff_days IS NOT NULL
      AND c.dpd <= f.delinquency_cutoff_days
      AND (r.written_date IS NULL OR r.written_date <= DATE '${as_of}')
),
concentration AS (
    SELECT facility_id, insurer_key, eligible_amount, facility_total, cap_amount,
           CASE WHEN cap_amount IS NULL THEN eligible_amount ELSE least(eligible_amount, cap_amount) END AS capped_amount
    FROM (
        SELECT e.facility_id, e.insurer_key, e.eligible_amount, e.facility_total,
               CAST(f.concentration_limit_pct * e.facility_total AS DECIMAL(18,2)) AS cap_amount
        FROM (SELECT facility_id, insurer_key, eligible_amount,
                     sum(eligible_amount) OVER (PARTITION BY facility_id) AS facility_total
              FROM (SELECT facility_id, insurer_key, coalesce(sum(commission_amount), 0.00) AS eligible_amount
                    FROM uncollected GROUP BY facility_id, insurer_key)) e
        LEFT JOIN doc_fac f ON e.facility_id = f.facility_id)
),
capped_base AS (
    SELECT f.facility_id, DATE '${as_of}' AS as_of_date,
           CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_eligible,
           CAST(coalesce(t.capped, 0) AS DECIMAL(18,2)) AS total_after_conc,
           CAST(coalesce(t.capped, 0) * f.max_advance_rate AS DECIMAL(18,2)) AS advance,
           CAST(coalesce(t.capped, 0) * f.reserve_rate AS DECIMAL(18,2)) AS reserve,
           CAST(coalesce(t.capped, 0) * f.max_advance_rate - coalesce(t.capped, 0) * f.reserve_rate AS DECIMAL(18,2)) AS borrowing_base,
           CAST(coalesce(t.capped, 0) * f.max_advance_rate - coalesce(t.capped, 0) * f.reserve_rate - f.current_outstanding AS DECIMAL(18,2)) AS headroom
    FROM doc_fac f
    LEFT JOIN (SELECT facility_id, CAST(sum(eligible_amount) AS DECIMAL(28,2)) AS total,
                      CAST(sum(capped_amount) AS DECIMAL(28,2)) AS capped
               FROM concentration GROUP BY facility_id) t ON f.facility_id = t.facility_id
),
complete_exc AS (
    SELECT * FROM (
        SELECT CASE WHEN c.dpd > f.delinquency_cutoff_days THEN 'Late'
                    WHEN c.match_status = 'short_pay' THEN 'Short Pay'
                    WHEN c.match_status = 'over_pay' THEN 'Over Pay'
                    WHEN c.match_status = 'unmatched' THEN 'Unmatched' END AS exception_type,
               c.policy_id, r.insurer, c.commission_due_date, c.expected_amount, c.txn_id,
               c.received_date, c.received_amount, c.dpd
        FROM doc_core c
        JOIN doc_pc r USING (policy_id, commission_due_date)
        LEFT JOIN doc_fac f ON r.facility_id = f.facility_id
        WHERE c.commission_due_date <= DATE '${as_of}')
    WHERE exception_type IS NOT NULL
    UNION ALL
    SELECT 'Unmatched Deposit', NULL, NULL, NULL, NULL, txn_id, txn_date, amount, NULL FROM unmatched_dep
)

, item AS (
    SELECT r.facility_id, lower(r.insurer) AS insurer_key, c.commission_due_date AS due, c.expected_amount, c.received_amount,
           c.match_status, c.received_date - c.commission_due_date AS lag, DATE '${as_of}' - c.commission_due_date AS age
    FROM doc_core c JOIN doc_pc r USING (policy_id, commission_due_date)
    WHERE c.expected_amount > 0
), history AS (
    SELECT * FROM item WHERE age BETWEEN 91 AND 455
), paid AS (
    SELECT insurer_key, lag AS k, sum(received_amount) AS paid FROM history WHERE lag IS NOT NULL GROUP BY ALL HAVING sum(received_amount) > 0
), unpaid AS (
    SELECT facility_id, insurer_key, due, age, sum(expected_amount) AS expected FROM item WHERE match_status = 'unmatched' GROUP BY ALL
), at_risk AS (
    SELECT a.insurer_key, a.age, sum(h.expected_amount) AS at_risk
    FROM (SELECT DISTINCT insurer_key, age FROM unpaid) a
    JOIN history h ON h.insurer_key IS NOT DISTINCT FROM a.insurer_key AND (h.match_status = 'unmatched' OR h.lag > a.age)
    GROUP BY ALL
)
SELECT u.facility_id, CAST(date_trunc('month', u.due + CAST(p.k AS INTEGER)) AS DATE) AS month,
       sum(CAST(u.expected AS DOUBLE) * CAST(p.paid AS DOUBLE) / CAST(o.at_risk AS DOUBLE)) AS expected_cash
FROM unpaid u
JOIN paid p ON p.insurer_key IS NOT DISTINCT FROM u.insurer_key AND p.k > u.age
JOIN at_risk o ON o.insurer_key IS NOT DISTINCT FROM u.insurer_key AND o.age = u.age
GROUP BY ALL

, remaining AS (
    SELECT gone.facility_id, gone.insurer_key, other.eligible_amount,
           CAST(f.concentration_limit_pct * (gone.facility_total - gone.eligible_amount) AS DECIMAL(18,2)) AS cap
    FROM concentration gone
    JOIN doc_fac f ON f.facility_id = gone.facility_id
    LEFT JOIN concentration other ON other.facility_id = gone.facility_id AND other.insurer_key IS DISTINCT FROM gone.insurer_key
),
kept AS (
    SELECT facility_id, insurer_key,
           coalesce(sum(CASE WHEN cap IS NULL THEN eligible_amount WHEN eligible_amount IS NOT NULL THEN least(eligible_amount, cap) END), 0) AS total
    FROM remaining GROUP BY facility_id, insurer_key
),
figures AS (
    SELECT k.facility_id, k.insurer_key, CAST(k.total AS DECIMAL(18,2)) AS eligible_after,
           CAST(CAST(k.total AS DECIMAL(28,2)) * f.max_advance_rate - CAST(k.total AS DECIMAL(28,2)) * f.reserve_rate AS DECIMAL(18,2)) AS base_after,
           CAST(CAST(k.total AS DECIMAL(28,2)) * f.max_advance_rate - CAST(k.total AS DECIMAL(28,2)) * f.reserve_rate - f.current_outstanding AS DECIMAL(18,2)) AS headroom_after
    FROM kept k JOIN doc_fac f ON f.facility_id = k.facility_id
)
SELECT n.*, CAST(b.borrowing_base - n.base_after AS DECIMAL(18,2)) AS base_loss
FROM figures n JOIN capped_base b ON b.facility_id = n.facility_id

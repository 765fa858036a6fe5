SELECT facility_id, check_name, value_text FROM (
    SELECT facility_id, 'null_term' AS check_name,
           nullif(concat_ws(',',
               CASE WHEN max_advance_rate IS NULL THEN 'max_advance_rate' END,
               CASE WHEN reserve_rate IS NULL THEN 'reserve_rate' END,
               CASE WHEN concentration_limit_pct IS NULL THEN 'concentration_limit_pct' END,
               CASE WHEN delinquency_cutoff_days IS NULL THEN 'delinquency_cutoff_days' END,
               CASE WHEN current_outstanding IS NULL THEN 'current_outstanding' END), '') AS value_text
    FROM facilities
    UNION ALL
    SELECT facility_id, 'rate_range',
           nullif(concat_ws(',',
               CASE WHEN max_advance_rate < 0 OR max_advance_rate > 1 THEN 'max_advance_rate' END,
               CASE WHEN reserve_rate < 0 OR reserve_rate > 1 THEN 'reserve_rate' END), '')
    FROM facilities
    UNION ALL
    SELECT facility_id, 'limit_range',
           CASE WHEN concentration_limit_pct <= 0 OR concentration_limit_pct > 1 THEN 'concentration_limit_pct' END
    FROM facilities
    UNION ALL
    SELECT facility_id, 'cutoff_range', CASE WHEN delinquency_cutoff_days < 0 THEN 'delinquency_cutoff_days' END
    FROM facilities)
WHERE value_text IS NOT NULL

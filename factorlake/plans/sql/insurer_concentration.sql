SELECT facility_id, insurer_key, CAST(eligible_amount AS DECIMAL(18,2)) AS eligible_amount,
       CAST(facility_total AS DECIMAL(18,2)) AS facility_total, cap_amount,
       CAST(capped_amount AS DECIMAL(18,2)) AS capped_amount,
       CAST(eligible_amount - capped_amount AS DECIMAL(18,2)) AS excess_amount
FROM concentration

SELECT exception_type, count(*) AS items,
       CAST(coalesce(sum(expected_amount), 0) AS DECIMAL(18,2)) AS expected_total,
       CAST(coalesce(sum(received_amount), 0) AS DECIMAL(18,2)) AS received_total
FROM complete_exc GROUP BY exception_type

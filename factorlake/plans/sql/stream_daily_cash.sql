SELECT account_id, currency, txn_date,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,2)) AS deposits,
       CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(18,2)) AS outflows,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) + coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(18,2)) AS net,
       count(*) AS lines
FROM (SELECT account_id, upper(trim(currency)) AS currency, txn_date,
             CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount
      FROM (SELECT DISTINCT * FROM bank_transactions) WHERE txn_date IS NOT NULL)
GROUP BY account_id, currency, txn_date

SELECT b.* FROM bank_distinct b JOIN bank_ok USING (txn_id)

SELECT least(DATE '${as_of}', coalesce(max(txn_date), DATE '${as_of}')) AS as_of_date FROM bank_transactions

SELECT policy_id, commission_due_date, txn_id, expected_amount, received_date, received_amount, confidence, pay_type FROM m2

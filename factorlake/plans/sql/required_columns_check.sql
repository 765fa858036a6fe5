SELECT table_name, column_name FROM (VALUES
    ('bank_transactions', 'txn_id'), ('bank_transactions', 'txn_date'), ('bank_transactions', 'amount'),
    ('bank_transactions', 'currency'), ('bank_transactions', 'description'), ('bank_transactions', 'account_id'),
    ('policy_commissions', 'policy_id'), ('policy_commissions', 'facility_id'), ('policy_commissions', 'insurer'),
    ('policy_commissions', 'insured_name'), ('policy_commissions', 'policy_number'),
    ('policy_commissions', 'commission_due_date'), ('policy_commissions', 'commission_amount'),
    ('policy_commissions', 'written_date'), ('policy_commissions', 'status'), ('policy_commissions', 'currency'),
    ('policy_commissions', 'expected_bank_memo'),
    ('facilities', 'facility_id'), ('facilities', 'counterparty_name'), ('facilities', 'max_advance_rate'),
    ('facilities', 'reserve_rate'), ('facilities', 'concentration_limit_pct'), ('facilities', 'delinquency_cutoff_days'),
    ('facilities', 'current_outstanding'), ('facilities', 'currency')) AS declared(table_name, column_name)
WHERE NOT EXISTS (
    SELECT 1 FROM information_schema.columns c
    WHERE c.table_name = declared.table_name
      AND (c.column_name = declared.column_name OR (declared.column_name = 'txn_date' AND c.column_name = 'date')))

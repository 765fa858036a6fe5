SELECT p.* FROM pc_distinct p JOIN pc_ok USING (policy_id, commission_due_date)

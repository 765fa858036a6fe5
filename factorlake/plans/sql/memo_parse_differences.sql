SELECT txn_id, description, coded_insurer, coded_policy_number, documented_insurer, documented_policy_number
FROM (
    SELECT txn_id, description,
           nullif(split_part(description, ' ', 2), '') AS coded_insurer,
           regexp_replace(description, '(?s)^.*(POL[0-9]+).*', '\1') AS coded_policy_number,
           nullif(regexp_extract(norm, '(?i)^DEP (.*?) COMM', 1), '') AS documented_insurer,
           nullif(upper(regexp_extract(norm, '(?i)^.*(POL[0-9]+)', 1)), '') AS documented_policy_number
    FROM (SELECT *, trim(regexp_replace(description, '[ \t\n\r\f\x0B]+', ' ', 'g')) AS norm FROM bank_transactions))
WHERE coded_insurer IS DISTINCT FROM documented_insurer
   OR coded_policy_number IS DISTINCT FROM documented_policy_number

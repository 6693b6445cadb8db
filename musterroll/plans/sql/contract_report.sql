-- uses: contract_column_rules, contract_date_rules, contract_contact_rules, contract_person_rules, contract_key_rules
-- uses: profile_table_inventory
WITH violations AS (
    SELECT table_name, column_name, rule_name FROM contract_column_rules
    UNION ALL SELECT table_name, column_name, rule_name FROM contract_date_rules
    UNION ALL SELECT table_name, column_name, rule_name FROM contract_contact_rules
    UNION ALL SELECT table_name, column_name, rule_name FROM contract_person_rules
    UNION ALL SELECT table_name, column_name, rule_name FROM contract_key_rules
), by_rule AS (
    SELECT table_name, column_name || ':' || rule_name AS rule, count(*) AS failures FROM violations GROUP BY ALL
)
SELECT table_name, row_count AS total_records, coalesce(sum(failures), 0)::BIGINT AS violation_count,
       count(rule) AS failed_rules, first(rule ORDER BY failures DESC, rule) AS worst_rule, count(rule) = 0 AS success
FROM profile_table_inventory LEFT JOIN by_rule USING (table_name)
WHERE table_name NOT IN ('per_person_type_usages_f', 'employees', 'per_jobs', 'hr_departments')
GROUP BY table_name, row_count

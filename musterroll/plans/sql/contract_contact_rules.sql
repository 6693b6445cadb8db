SELECT 'communications' AS table_name, unique_id AS row_key, 'contact_value' AS column_name,
       'contact_format' AS rule_name, contact_value AS failing_value
FROM communications
WHERE contact_type IS NOT NULL AND contact_value IS NOT NULL
  AND NOT CASE contact_type
          WHEN 'EMAIL' THEN regexp_full_match(contact_value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
          WHEN 'PHONE' THEN regexp_full_match(contact_value, '\+?1?[0-9]{9,15}')
          ELSE false END

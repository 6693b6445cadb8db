-- uses: check_date_ranges, check_missing_fields, check_orphans, check_duplicate_keys, check_missing_children
-- uses: check_primary_contacts, check_nationality_codes
SELECT table_name, check_type, '' AS subject, record_count
FROM check_date_ranges UNPIVOT (record_count FOR check_type IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL SELECT table_name, 'missing_field', column_name, missing_count FROM check_missing_fields
UNION ALL SELECT table_name, 'orphaned', '', orphaned_count FROM check_orphans
UNION ALL SELECT 'workers', 'duplicate_keys', '', count(*) FROM check_duplicate_keys WHERE check_type LIKE '%workers'
UNION ALL SELECT 'assignments', 'duplicate_keys', '', count(*) FROM check_duplicate_keys WHERE check_type LIKE '%ments'
UNION ALL SELECT 'workers', 'missing_children', '', count(*) FROM check_missing_children
UNION ALL SELECT 'communications', 'multiple_primaries', '', count(*) FROM check_primary_contacts
UNION ALL SELECT 'workers', 'unlisted_nationality', nationality, record_count FROM check_nationality_codes

-- uses: worker_directory, worker_contacts, worker_addresses, worker_assignments, worker_complete_profile
-- uses: worker_demographics, assignment_statistics, contact_method_stats, geographic_distribution
-- uses: department_age_distribution, department_nationality_mix, country_contact_mix
SELECT 'worker_directory' AS report_name, count(*) AS row_count FROM worker_directory
UNION ALL SELECT 'worker_contacts', count(*) FROM worker_contacts
UNION ALL SELECT 'worker_addresses', count(*) FROM worker_addresses
UNION ALL SELECT 'worker_assignments', count(*) FROM worker_assignments
UNION ALL SELECT 'worker_complete_profile', count(*) FROM worker_complete_profile
UNION ALL SELECT 'worker_demographics', count(*) FROM worker_demographics
UNION ALL SELECT 'assignment_statistics', count(*) FROM assignment_statistics
UNION ALL SELECT 'contact_method_stats', count(*) FROM contact_method_stats
UNION ALL SELECT 'geographic_distribution', count(*) FROM geographic_distribution
UNION ALL SELECT 'department_age_distribution', count(*) FROM department_age_distribution
UNION ALL SELECT 'department_nationality_mix', count(*) FROM department_nationality_mix
UNION ALL SELECT 'country_contact_mix', count(*) FROM country_contact_mix

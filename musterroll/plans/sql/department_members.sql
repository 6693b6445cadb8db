SELECT DISTINCT person_id, organization_id, name AS department_name, parent_organization_id
FROM per_all_assignments_f JOIN hr_departments USING (organization_id)
WHERE (primary_flag, assignment_type, effective_latest_change) = ('Y', 'E', 'Y')
  AND DATE '2025-01-15' BETWEEN effective_start_date AND effective_end_date

-- uses: current_employees
SELECT person_id, employee_number, first_name, last_name, sex, date_of_birth, national_identifier,
       current_employee_flag, assignment_id, assignment_type, assignment_status_type_id, business_group_id,
       organization_id, job_id, position_id, grade_id
FROM current_employees JOIN per_all_assignments_f spell USING (person_id)
WHERE assignment_status_type_id = 1
  AND DATE '2025-01-15' BETWEEN spell.effective_start_date AND spell.effective_end_date

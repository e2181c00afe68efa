SELECT 'raw_students' AS table_name, 'admission_year' AS column_name, student_id AS entity_id,
    admission_year::VARCHAR AS old_value
FROM first_students WHERE (admission_year BETWEEN 2000 AND 2025) IS NOT TRUE
UNION ALL
SELECT 'raw_courses', 'credit_hours', course_id, credit_hours::VARCHAR
FROM courses WHERE valid_hours IS NULL
UNION ALL
SELECT 'raw_accounts', 'account_type', account_id, account_type
FROM first_accounts
WHERE (account_type IN ('Asset', 'Liability', 'Equity', 'Revenue', 'Expense')) IS NOT TRUE
UNION ALL
SELECT 'raw_employees', 'department_id', employee_id, department_id::VARCHAR
FROM first_employees ANTI JOIN department_docs USING (department_id)
UNION ALL
SELECT 'department_docs', 'manager_id', department_id, manager_id::VARCHAR
FROM first_departments
WHERE (manager_id IN (SELECT employee_id FROM raw_employees UNION SELECT 0)) IS NOT TRUE

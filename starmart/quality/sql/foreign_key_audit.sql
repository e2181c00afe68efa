WITH children AS (
    SELECT 'raw_employees' AS table_name, department_id FROM raw_employees
    UNION ALL BY NAME
    SELECT 'staff_reviews' AS table_name, date_key, employee_id FROM staff_reviews
    UNION ALL BY NAME
    SELECT 'academic_records' AS table_name, date_key, student_id, course_id, employee_id
    FROM academic_records
    UNION ALL BY NAME
    SELECT 'finance_records' AS table_name, date_key, account_id, department_id, vendor_id
    FROM finance_records
),
defined (column_name, missing_value) AS (
    SELECT 'date_key', date_key FROM raw_calendar
    UNION SELECT 'student_id', student_id FROM raw_students
    UNION SELECT 'course_id', course_id FROM raw_courses
    UNION SELECT 'employee_id', employee_id FROM raw_employees
    UNION SELECT 'account_id', account_id FROM raw_accounts
    UNION SELECT 'vendor_id', vendor_id FROM raw_vendors
    UNION SELECT 'department_id', department_id FROM department_docs
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (UNPIVOT children ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE missing_value)
ANTI JOIN defined USING (column_name, missing_value)
GROUP BY ALL

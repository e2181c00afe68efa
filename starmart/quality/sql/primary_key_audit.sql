SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'raw_students' AS table_name, student_id AS key_value FROM raw_students
    UNION ALL SELECT 'raw_employees', employee_id FROM raw_employees
    UNION ALL SELECT 'raw_courses', course_id FROM raw_courses
    UNION ALL SELECT 'department_docs', department_id FROM department_docs
    UNION ALL SELECT 'raw_accounts', account_id FROM raw_accounts
    UNION ALL SELECT 'raw_vendors', vendor_id FROM raw_vendors
    UNION ALL SELECT 'raw_calendar', date_key FROM raw_calendar
    UNION ALL SELECT 'enrolments', enrolment_id FROM enrolments
    UNION ALL SELECT 'staff_reviews', review_id FROM staff_reviews
    UNION ALL SELECT 'postings', posting_id FROM postings
)
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL

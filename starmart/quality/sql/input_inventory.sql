SELECT 'raw_students' AS table_name, true AS present, count(*) AS row_count FROM raw_students
UNION ALL SELECT 'raw_employees', true, count(*) FROM raw_employees
UNION ALL SELECT 'raw_courses', true, count(*) FROM raw_courses
UNION ALL SELECT 'department_docs', true, count(*) FROM department_docs
UNION ALL SELECT 'raw_accounts', true, count(*) FROM raw_accounts
UNION ALL SELECT 'raw_vendors', true, count(*) FROM raw_vendors
UNION ALL SELECT 'raw_calendar', true, count(*) FROM raw_calendar
UNION ALL SELECT 'enrolments', true, count(*) FROM enrolments
UNION ALL SELECT 'staff_reviews', true, count(*) FROM staff_reviews
UNION ALL SELECT 'postings', true, count(*) FROM postings
UNION ALL SELECT 'academic_records', true, count(*) FROM academic_records
UNION ALL SELECT 'finance_records', true, count(*) FROM finance_records
UNION ALL SELECT 'staff_records', true, count(*) FROM staff_records

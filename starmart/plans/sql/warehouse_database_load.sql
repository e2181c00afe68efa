SELECT 'dim_date' AS table_name, 1 AS load_order, count(*) AS row_count FROM dates
UNION ALL SELECT 'dim_department', 2, count(*) FROM first_departments
UNION ALL SELECT 'dim_account', 3, count(*) FROM first_accounts
UNION ALL SELECT 'dim_vendor', 4, count(*) FROM first_vendors
UNION ALL SELECT 'dim_course', 5, count(*) FROM first_courses
UNION ALL SELECT 'dim_student', 6, count(*) FROM first_students
UNION ALL SELECT 'dim_employee', 7, count(*) FROM first_employees

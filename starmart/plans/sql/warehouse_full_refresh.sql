SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dates
UNION ALL SELECT 'dim_department', count(*) FROM first_departments
UNION ALL SELECT 'dim_account', count(*) FROM first_accounts
UNION ALL SELECT 'dim_vendor', count(*) FROM first_vendors
UNION ALL SELECT 'dim_course', count(*) FROM first_courses
UNION ALL SELECT 'dim_student', count(*) FROM first_students
UNION ALL SELECT 'dim_employee', count(*) FROM first_employees
UNION ALL SELECT 'fact_academics', count(*) FROM screened_enrolments WHERE reason IS NULL
UNION ALL SELECT 'fact_hr_metrics', count(*) FROM screened_reviews WHERE reason IS NULL
UNION ALL SELECT 'fact_finance', count(*) FROM screened_postings WHERE reason IS NULL

WITH counted (dimension, staged, identified, passing, kept) AS (
    SELECT 'dim_student', count(*), count(student_id), count(student_id) FILTER (
        regexp_full_match(birth_date, '\d{4}-\d\d-\d\d')
        AND try_cast(birth_date AS DATE) BETWEEN DATE '1964-12-31' AND DATE '2009-12-31'
    ), (SELECT count(*) FROM first_students) FROM raw_students
    UNION ALL SELECT 'dim_employee', count(*), count(employee_id), count(employee_id),
        count(DISTINCT employee_id) FROM raw_employees
    UNION ALL SELECT 'dim_course', count(*), count(course_id), count(course_id),
        count(DISTINCT course_id) FROM raw_courses
    UNION ALL SELECT 'dim_department', count(*), count(department_id), count(department_id),
        count(DISTINCT department_id) FROM department_docs
    UNION ALL SELECT 'dim_account', count(*), count(account_id), count(account_id),
        count(DISTINCT account_id) FROM raw_accounts
    UNION ALL SELECT 'dim_vendor', count(*), count(vendor_id), count(vendor_id),
        count(DISTINCT vendor_id) FROM raw_vendors
    UNION ALL SELECT 'dim_date', count(*), count(date_key), count(date_key),
        count(DISTINCT date_key) FROM raw_calendar
)
SELECT
    dimension, staged AS raw_rows, staged - identified AS null_id_rows,
    identified - passing AS filtered_rows, passing - kept AS duplicate_rows, kept AS valid_rows
FROM counted

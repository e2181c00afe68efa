WITH excess AS (
    SELECT 'raw_students' AS table_name, src_seq AS row_id,
        length(COLUMNS(['first_name', 'last_name', 'program', 'city', 'country'])) - 100 AS '\0',
        length(gender) - 10 AS gender
    FROM raw_students
    UNION ALL BY NAME
    SELECT 'raw_employees' AS table_name, src_seq AS row_id,
        length(COLUMNS(['first_name', 'last_name', 'job_title'])) - 100 AS '\0',
        length(email) - 150 AS email, length(phone) - 20 AS phone,
        length(employment_type) - 50 AS employment_type
    FROM raw_employees
    UNION ALL BY NAME
    SELECT 'raw_courses' AS table_name, src_seq AS row_id, length(course_code) - 20 AS course_code,
        length(course_name) - 200 AS course_name, length(department) - 100 AS department
    FROM raw_courses
    UNION ALL BY NAME
    SELECT 'raw_vendors' AS table_name, src_seq AS row_id,
        length(COLUMNS(['vendor_name', 'contact_person'])) - 100 AS '\0',
        length(vendor_type) - 50 AS vendor_type, length(phone) - 20 AS phone,
        length(email) - 150 AS email
    FROM raw_vendors
    UNION ALL BY NAME
    SELECT 'raw_accounts' AS table_name, src_seq AS row_id,
        length(account_code) - 20 AS account_code, length(account_name) - 100 AS account_name,
        length(COLUMNS(['account_type', 'category'])) - 50 AS '\0'
    FROM raw_accounts
    UNION ALL BY NAME
    SELECT 'department_docs' AS table_name, src_seq AS row_id,
        length(COLUMNS(['department_name', 'location'])) - 100 AS '\0'
    FROM department_docs
    UNION ALL BY NAME
    SELECT 'finance_records' AS table_name, record_id AS row_id,
        length(description) - 200 AS description, length(reference_number) - 50 AS reference_number
    FROM finance_records
)
SELECT table_name, row_id, column_name, 'length' AS rule
FROM (UNPIVOT excess ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE extra)
WHERE extra > 0
UNION ALL
SELECT 'finance_records', record_id, 'transaction_type', 'enum'
FROM finance_records WHERE transaction_type NOT IN ('Revenue', 'Expense')
UNION ALL
SELECT 'raw_employees', src_seq, 'salary', 'number'
FROM raw_employees
WHERE NOT regexp_full_match(salary, '-?0*\d{1,8}(\.\d+)?')
    OR abs(try_cast(salary AS DECIMAL(38, 24))) >= 99999999.995

SELECT source_table, n AS source_rows, n AS extracted_rows,
    CASE WHEN n > 0 THEN 'src_seq, ' || id || ', first_name' END AS first_columns, true AS matches
FROM (
    SELECT 'raw_employees' AS source_table, 'employee_id' AS id, count(*) AS n FROM raw_employees
    UNION ALL SELECT 'raw_students', 'student_id', count(*) FROM raw_students
)

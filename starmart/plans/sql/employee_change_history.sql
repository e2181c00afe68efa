WITH changes AS (
    SELECT * FROM raw_employees WHERE employee_id IS NOT NULL
    QUALIFY (job_title, salary, department_id) IS DISTINCT FROM
        lag((job_title, salary, department_id)) OVER (PARTITION BY employee_id ORDER BY src_seq)
)
SELECT
    employee_id, (row_number() OVER career)::INT AS version, job_title, salary, department_id,
    src_seq AS from_seq, lead(src_seq) OVER career AS to_seq
FROM changes
WINDOW career AS (PARTITION BY employee_id ORDER BY src_seq)

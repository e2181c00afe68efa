WITH teaching AS (
    SELECT department_id, count(DISTINCT student_id) AS students, avg(grade) AS avg_grade
    FROM academic_records JOIN first_employees USING (employee_id)
    GROUP BY ALL
),
overtime AS (
    SELECT department_id, sum(overtime_hours) AS hours
    FROM (SELECT DISTINCT * FROM staff_reviews) JOIN first_employees USING (employee_id)
    GROUP BY ALL
)
SELECT
    d.department_id, department_name,
    (SELECT count(*) FROM first_employees e WHERE e.department_id = d.department_id)
        AS employee_count,
    coalesce(students, 0) AS students_taught, avg_grade, coalesce(hours, 0) AS overtime_hours,
    coalesce(sum(amount) FILTER (transaction_type = 'Revenue'), 0) AS revenue,
    coalesce(sum(amount) FILTER (transaction_type = 'Expense'), 0) AS expense
FROM departments d
LEFT JOIN teaching USING (department_id)
LEFT JOIN overtime USING (department_id)
LEFT JOIN finance_records USING (department_id)
GROUP BY d.department_id, department_name, students, avg_grade, hours

SELECT
    given.titled || ' ' || family.titled AS instructor_name, job_title, department_name,
    sum(grade * 100)::BIGINT / (count(grade) * 100) AS avg_grade,
    count(DISTINCT student_id) AS students_taught
FROM first_employees
JOIN departments USING (department_id)
JOIN academic_records USING (employee_id)
LEFT JOIN tidy given ON given.raw = first_name
LEFT JOIN tidy family ON family.raw = last_name
WHERE regexp_matches(job_title, '(?i)professor|instructor')
GROUP BY ALL
HAVING count(grade) > 0
ORDER BY avg_grade DESC, instructor_name NULLS FIRST, job_title NULLS FIRST,
    department_name NULLS FIRST
LIMIT 15

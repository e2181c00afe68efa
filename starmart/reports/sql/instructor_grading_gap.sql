SELECT
    employee_id, count(*) AS graded_count, count(DISTINCT course_id) AS course_count,
    avg(grade) AS avg_grade, avg(course_mean) AS expected_grade
FROM (
    SELECT *, avg(grade) OVER (PARTITION BY course_id) AS course_mean
    FROM academic_records WHERE course_id IS NOT NULL AND grade IS NOT NULL
)
WHERE employee_id IS NOT NULL
GROUP BY ALL

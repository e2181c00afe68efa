SELECT
    course_id, count(*) AS record_count, count(grade) AS graded_count,
    count(*) FILTER (grade >= 50) AS pass_count, avg(grade) AS avg_grade
FROM academic_records
GROUP BY ALL

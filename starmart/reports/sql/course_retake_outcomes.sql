SELECT
    course_id, count(*) AS students, count(*) FILTER (len(grades) > 1) AS retakers,
    count(*) FILTER (grades[1] < 50 AND grades[-1] >= 50) AS recovered,
    avg(grades[-1] - grades[1]) FILTER (len(grades) > 1) AS avg_grade_change
FROM (
    SELECT course_id, student_id, list(best ORDER BY date) AS grades
    FROM (SELECT course_id, student_id, date, max(grade) AS best FROM dated_results GROUP BY ALL)
    WHERE course_id IS NOT NULL AND student_id IS NOT NULL AND best IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

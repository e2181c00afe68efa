SELECT
    program, semester, count(DISTINCT student_id) AS student_count, avg(grade) AS avg_grade,
    avg(attendance_percent) AS avg_attendance, 100 * avg((grade >= 50)::INT) AS pass_rate
FROM dated_results JOIN students USING (student_id)
WHERE grade IS NOT NULL
GROUP BY ALL

SELECT program, count(*) AS student_count
FROM students
GROUP BY ALL
ORDER BY student_count DESC, program NULLS FIRST
LIMIT 10

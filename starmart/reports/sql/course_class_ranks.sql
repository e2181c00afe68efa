SELECT
    course_id, student_id, max(grade) AS best_grade,
    rank() OVER (PARTITION BY course_id ORDER BY max(grade) DESC) AS class_rank,
    count(*) OVER (PARTITION BY course_id) AS class_size
FROM academic_records
WHERE course_id IS NOT NULL AND student_id IS NOT NULL AND grade IS NOT NULL
GROUP BY course_id, student_id

WITH used AS (
    SELECT
        *,
        sum(attendance_percent) FILTER (grade < 50) OVER peers AS peer_total,
        count(*) FILTER (grade < 50) OVER peers AS peer_count
    FROM dated_results JOIN students USING (student_id)
    WHERE grade IS NOT NULL AND attendance_percent IS NOT NULL
    WINDOW peers AS (PARTITION BY program, semester)
)
SELECT
    student_id, semester, program,
    (sum(grade) * 100)::BIGINT / (100 * count(*)) AS avg_grade,
    avg(attendance_percent) AS avg_attendance, peer_total / peer_count AS peer_attendance,
    if(sum(attendance_percent) * peer_count < peer_total * count(*), 'attendance', 'academic')
        AS focus,
    rank() OVER (PARTITION BY program, semester ORDER BY avg_grade) AS priority
FROM used
GROUP BY student_id, semester, program, peer_total, peer_count
HAVING sum(grade) < 50 * count(*)

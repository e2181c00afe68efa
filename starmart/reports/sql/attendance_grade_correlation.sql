SELECT program, record_count, if(varies, r, NULL) AS correlation, if(varies, b, NULL) AS slope
FROM (
    SELECT
        program, count(*) AS record_count,
        corr(grade, attendance_percent) AS r, regr_slope(grade, attendance_percent) AS b,
        count(DISTINCT grade) > 1 AND count(DISTINCT attendance_percent) > 1 AS varies
    FROM academic_records JOIN students USING (student_id)
    WHERE grade IS NOT NULL AND attendance_percent IS NOT NULL
    GROUP BY program
)

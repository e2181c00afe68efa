WITH credited AS (
    SELECT r.*, coalesce(valid_hours, 0) AS credits,
        row_number() OVER (PARTITION BY student_id, course_id ORDER BY grade DESC NULLS LAST) AS attempt
    FROM academic_records r LEFT JOIN courses USING (course_id)
    WHERE student_id IS NOT NULL
)
SELECT
    student_id, count(*) AS record_count, count(DISTINCT course_id) AS courses_taken,
    coalesce(sum(credits) FILTER (attempt = 1 AND grade >= 50), 0)::BIGINT AS credits_earned,
    sum(grade * credits)::DOUBLE / nullif(sum(credits) FILTER (grade IS NOT NULL), 0)
        AS weighted_grade,
    coalesce(sum(fee_paid), 0) AS total_fees
FROM credited
GROUP BY ALL

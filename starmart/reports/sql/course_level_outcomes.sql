SELECT
    department, course_level, count(*) AS record_count, avg(grade) AS avg_grade,
    100 * avg((grade >= 50)::INT) AS pass_rate, coalesce(sum(fee_paid), 0) AS total_fees
FROM academic_records JOIN courses USING (course_id)
GROUP BY ALL

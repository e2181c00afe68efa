SELECT
    enrolment_id, row_number() OVER (ORDER BY enrolment_id) AS record_id,
    date_key, student_id, course_id, employee_id, round(grade, 1)::DECIMAL(5, 2) AS grade,
    round(CASE WHEN presence < 60 THEN 60 WHEN presence > 100 THEN 100 ELSE presence END, 1)
        ::DECIMAL(5, 2) AS attendance_percent,
    (repaired_hours * if(discounted, 200, 250))::DECIMAL(10, 2) AS fee_paid
FROM graded_enrolments

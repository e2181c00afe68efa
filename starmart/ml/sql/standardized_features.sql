SELECT
    record_id,
    (grade - avg(grade) OVER ()) / coalesce(nullif(stddev_pop(grade) OVER (), 0), 1) AS grade_z,
    (attendance_percent - avg(attendance_percent) OVER ())
        / coalesce(nullif(stddev_pop(attendance_percent) OVER (), 0), 1) AS attendance_z,
    (fee_paid - avg(fee_paid) OVER ()) / coalesce(nullif(stddev_pop(fee_paid) OVER (), 0), 1) AS fee_z
FROM academic_records JOIN students USING (student_id)
WHERE grade + attendance_percent + fee_paid IS NOT NULL AND program IS NOT NULL

SELECT
    min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS copies,
    student_id, course_id
FROM academic_records
GROUP BY date_key, student_id, course_id, employee_id, grade, attendance_percent, fee_paid
HAVING count(*) > 1
